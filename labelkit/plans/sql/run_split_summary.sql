-- Logged coverage per run and side. (DuckDB)
with d as (
  select * from scores qualify row_number() over (partition by run_id, epoch, split, path order by logged_at, batch_id) = 1
)
select run_id, split, count(distinct epoch) as epochs, count(distinct path) as images,
  count(distinct case when len(string_split(path, '/')) >= 3 then string_split(path, '/')[3] end) as patients, count(*) as rows, count(distinct (coalesce(epoch, -999999), batch_id)) as batches
from d group by all
