SELECT page_id,
       regexp_extract(u, '^([^/?]*)', 1) AS url_host,
       regexp_extract(u, '^[^/]*/([^?]*)', 1) AS url_path,
       nullif(regexp_extract(url, '[?&]page=([^&]*)', 1), '') AS page_param,
       nullif(regexp_extract(url, '[?&]sort=([^&]*)', 1), '') AS sort_param,
       nullif(regexp_extract(url, '[?&]uid=([^&]*)', 1), '') AS uid_param
FROM (SELECT page_id, url, regexp_replace(url, '^(http://|https://|android-app://)', '') AS u FROM result_pages) AS p
