-- uses: resample_countdown
SELECT event_id, num_service, seconds_before,
       if(round(sum(amount) OVER point, 9) = 0, 0, sum(amount) OVER point) AS grid_total,
       amount / nullif(grid_total, 0) AS share, count(*) OVER point AS n_members
FROM resample_countdown WHERE amount IS NOT NULL
WINDOW point AS (PARTITION BY event_id, seconds_before)
