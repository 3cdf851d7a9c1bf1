-- Listed paths against image files. (DuckDB)
with l as (select path from manifest union select path from holdout),
f as (
  select case when starts_with(origin, 'file:///data/xray/') then substr(origin, 19) else origin end as path, height from images
),
pf as (select path, count(*) as image_rows, bool_or(height > 0) as decodable from f group by path)
select coalesce(l.path, pf.path) as path, l.path is not null as listed, coalesce(image_rows, 0) as image_rows, coalesce(decodable, false) as decodable
from l full outer join pf on l.path = pf.path
