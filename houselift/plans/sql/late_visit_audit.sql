-- Per UTC arrival day and source: rows, rows arriving over 48 hours after the visit, largest delay.
SELECT CAST(received_at AS DATE) AS arrival_day, source, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(visit_start)) / 3600000000.0 > 48) AS late,
       max((epoch_us(received_at) - epoch_us(visit_start)) / 3600000000.0) AS max_delay_hours
FROM visits GROUP BY ALL
