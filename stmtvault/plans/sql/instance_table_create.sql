-- One row per distinct lower-cased (tenant, instance) pair; created when both are usable names.
SELECT lower(tenant) AS tenant, lower(instance_name) AS instance_name,
       coalesce(regexp_full_match(lower(tenant), '[a-z_][a-z0-9_]*')
                AND regexp_full_match(lower(instance_name), '[a-z_][a-z0-9_]*'), false) AS created,
       count(*) AS calls,
       min(requested_at) AS first_requested_at
FROM instance_registrations
GROUP BY lower(tenant), lower(instance_name)
