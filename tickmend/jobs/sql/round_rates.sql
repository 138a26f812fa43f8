WITH spelled AS (
    SELECT payout_id, if(isfinite(payout_rate), payout_rate, NULL) AS rate,
           TRY_CAST(rate::VARCHAR AS DECIMAL(36, 20)) * 10 AS tenths, floor(tenths) AS whole_tenths,
           tenths - whole_tenths AS rest
    FROM payouts
)
SELECT payout_id, if(rate >= 10, floor(rate), whole_tenths::DOUBLE / 10) AS floored_rate,
       if(rate > 0, (whole_tenths + (rest > 0.5 OR rest = 0.5 AND whole_tenths % 2 = 1)::INT)::DOUBLE / 10, trunc(rate))
           AS final_rate
FROM spelled
