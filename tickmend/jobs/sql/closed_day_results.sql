-- uses: event_holdings, daily_results_summary
-- `warehouse_daily_results`, over the same tables as `event_holdings`.
SELECT * FROM (
    SELECT feed_day, count(*) AS n_events, count(*) FILTER (origin = 'landed') AS n_landed,
           count(*) FILTER (n_captured > 0) AS n_with_captures, count(*) FILTER (outcome = 'reconciled') AS n_reconciled
    FROM event_holdings GROUP BY ALL)
JOIN daily_results_summary USING (feed_day, n_events)
