-- Each load request's file epoch (last ten characters of the name, all digits,
-- at most 9223372035) and day label (partition name that is exactly a real date).
SELECT
  request_id,
  CASE WHEN regexp_full_match(right(logfile_name, 10), '[0-9]{10}')
        AND CAST(right(logfile_name, 10) AS BIGINT) <= 9223372035
       THEN CAST(right(logfile_name, 10) AS BIGINT) END AS log_timestamp,
  CASE WHEN regexp_full_match(partition_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(try_strptime(partition_name, '%Y-%m-%d') AS DATE) END AS log_sample_time
FROM load_requests
