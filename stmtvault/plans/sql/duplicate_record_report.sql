-- Shipped files in which some record appears more than once.
SELECT tenant, instance_name, logfile_name,
       count(DISTINCT byte_offset) AS distinct_records,
       count(*) AS total_rows,
       count(*) - count(DISTINCT byte_offset) AS repeated_rows
FROM log_records
GROUP BY tenant, instance_name, logfile_name
HAVING count(*) > count(DISTINCT byte_offset)
