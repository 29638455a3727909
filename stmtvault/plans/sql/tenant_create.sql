-- One row per distinct lower-cased tenant text, whether it is usable as a name,
-- when it was first asked for and how often.
SELECT lower(tenant) AS tenant,
       coalesce(regexp_full_match(lower(tenant), '[a-z_][a-z0-9_]*'), false) AS valid,
       min(requested_at) AS first_requested_at,
       count(*) AS calls
FROM instance_registrations
GROUP BY lower(tenant)
