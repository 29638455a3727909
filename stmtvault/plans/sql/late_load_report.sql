-- Per instance: files in both the listing and the requests, how many were first
-- requested more than a day after they were written, and the delays.
WITH first_request AS (
  SELECT tenant, instance_name, logfile_name, min(requested_at) AS first_at
  FROM load_requests GROUP BY ALL
), delays AS (
  SELECT f.tenant, f.instance_name,
         CAST(floor((epoch_us(r.first_at) - epoch_us(f.modified_at)) / 1000000.0) AS BIGINT) AS delay_s
  FROM log_files f JOIN first_request r USING (tenant, instance_name, logfile_name)
)
SELECT tenant, instance_name, count(*) AS files,
       count(*) FILTER (WHERE delay_s > 86400) AS late_files,
       max(delay_s) AS max_delay_s,
       CAST(quantile_disc(delay_s, 0.5) AS BIGINT) AS median_delay_s
FROM delays GROUP BY ALL
