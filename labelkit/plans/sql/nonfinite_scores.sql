-- NULL and NaN score rows per group. (DuckDB)
with d as (
  select *, coalesce(list_bool_or(list_transform(scores, lambda x: isnan(x))), false) as nan
  from scores qualify row_number() over (partition by run_id, epoch, split, path order by logged_at, batch_id) = 1
)
select run_id, epoch, split, count(*) as rows, count(*) filter (where scores is null) as null_rows,
  count(*) filter (where nan) as nan_rows, count(distinct case when nan then batch_id end) as nan_batches,
  count(*) filter (where scores is null) + count(*) filter (where nan) = 0 as finite
from d group by all
