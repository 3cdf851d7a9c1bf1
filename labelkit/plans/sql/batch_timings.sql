-- Time between logged batches per run, epoch and split. (DuckDB)
with b as (select run_id, epoch, split, batch_id, min(logged_at) as logged from scores group by all),
g as (select *, epoch_us(logged) - epoch_us(lag(logged) over (partition by run_id, epoch, split order by logged)) as gap from b),
i as (select run_id, epoch, split, count(distinct path) as images from scores group by all)
select g.run_id, g.epoch, g.split, count(*) as batches, any_value(i.images) as images, min(logged) as started_at,
  avg(gap) / 1e6 as mean_seconds, max(gap) / 1e6 as max_seconds
from g join i on i.run_id = g.run_id and i.epoch is not distinct from g.epoch and i.split = g.split group by all
