-- uses: clean_amount_ticks, implied_shares
SELECT event_id, update_time, num_service, amount, pool_total, return_rate,
       CASE WHEN is_active IS NULL THEN 'amounts' WHEN pool IS NULL THEN 'rates' ELSE 'both' END AS found_in
FROM (SELECT * FROM clean_amount_ticks WHERE pool = 'B')
FULL JOIN implied_shares USING (event_id, update_time, num_service)
