SELECT CAST(NULL AS VARCHAR) AS app_id, filename, CAST(cnt AS BIGINT) AS cnt,
       nf / nullif(cnt, 0) AS f, nm / nullif(cnt, 0) AS m,
       CASE WHEN cnt > 0 THEN coalesce(nf18 / nullif(nf, 0), 0.0) END AS f18,
       CASE WHEN cnt > 0 THEN coalesce(nf25 / nullif(nf, 0), 0.0) END AS f25,
       CASE WHEN cnt > 0 THEN coalesce(nf35 / nullif(nf, 0), 0.0) END AS f35,
       CASE WHEN cnt > 0 THEN coalesce(nf45 / nullif(nf, 0), 0.0) END AS f45,
       CASE WHEN cnt > 0 THEN coalesce(nf55 / nullif(nf, 0), 0.0) END AS f55,
       CASE WHEN cnt > 0 THEN coalesce(nf65 / nullif(nf, 0), 0.0) END AS f65,
       CASE WHEN cnt > 0 THEN coalesce(nm18 / nullif(nm, 0), 0.0) END AS m18,
       CASE WHEN cnt > 0 THEN coalesce(nm25 / nullif(nm, 0), 0.0) END AS m25,
       CASE WHEN cnt > 0 THEN coalesce(nm35 / nullif(nm, 0), 0.0) END AS m35,
       CASE WHEN cnt > 0 THEN coalesce(nm45 / nullif(nm, 0), 0.0) END AS m45,
       CASE WHEN cnt > 0 THEN coalesce(nm55 / nullif(nm, 0), 0.0) END AS m55,
       CASE WHEN cnt > 0 THEN coalesce(nm65 / nullif(nm, 0), 0.0) END AS m65
FROM dec_audit
