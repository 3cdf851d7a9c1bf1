-- Scored paths without a target or with conflicting targets. (DuckDB)
with s as (select distinct run_id, split, path from scores),
v as (
  select path, 'manifest' as src, count(*) as n from (select distinct * from manifest) group by path
  union all
  select path, 'holdout', count(*) from (select distinct * from holdout) group by path
)
select s.run_id, s.split, count(*) as scored, count(*) filter (where v.n is null) as without_target,
  count(*) filter (where v.n > 1) as conflicting
from s left join v on v.path = s.path and v.src = case when s.split = 'test' then 'holdout' else 'manifest' end
group by all
