-- Per site and day with late rows: rows loaded more than 24 hours after their time, their net, the longest delay and all rows.
WITH s AS (SELECT DISTINCT id, site_id, calendar_date, date_time, net_amount, loaded_at FROM sales_fact),
t AS (SELECT *, loaded_at > date_time + INTERVAL 24 HOUR AS late FROM s)
SELECT site_id, calendar_date, count(*) FILTER (WHERE late) AS late_rows,
       CAST(sum(net_amount) FILTER (WHERE late) AS DECIMAL(38,4)) AS late_net,
       CAST(max(floor(epoch_us(loaded_at - date_time) / 3600000000)) FILTER (WHERE late) AS BIGINT) AS max_delay_hours,
       count(*) AS total_rows
FROM t GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0
