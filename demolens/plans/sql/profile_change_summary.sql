SELECT coalesce(o.attribute, n.attribute) AS attribute, o.label AS old_label, o.source AS old_source,
       n.label AS new_label, n.source AS new_source, CAST(count(*) AS BIGINT) AS users
FROM published_profile o FULL JOIN dec_profile n ON o.uid = n.uid AND o.attribute = n.attribute
GROUP BY 1, 2, 3, 4, 5
