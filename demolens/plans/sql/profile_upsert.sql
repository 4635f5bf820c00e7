SELECT coalesce(n.uid, o.uid) AS uid, coalesce(n.attribute, o.attribute) AS attribute,
       CASE WHEN n.uid IS NOT NULL THEN n.label ELSE o.label END AS label,
       CASE WHEN n.uid IS NOT NULL THEN n.source ELSE o.source END AS source,
       CASE WHEN n.uid IS NOT NULL THEN DATE '2025-12-01' ELSE o.period END AS period,
       CASE WHEN n.uid IS NULL THEN 'kept' WHEN o.uid IS NULL THEN 'new'
            WHEN o.label <> n.label OR o.source <> n.source THEN 'changed' ELSE 'same' END AS change
FROM published_profile o FULL JOIN dec_profile n ON o.uid = n.uid AND o.attribute = n.attribute
