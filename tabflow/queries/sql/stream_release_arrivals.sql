SELECT strftime(make_timestamp(epoch_us(published_at)), '%Y-%m') AS published_month,
       count(*) AS n_releases, count(*) FILTER (delay_days > 30) AS n_late,
       floor(max(delay_days))::INT AS max_delay_days
FROM (SELECT *, (epoch_us(received_at) - epoch_us(published_at)) / 864e8 AS delay_days
      FROM releases)
GROUP BY ALL
