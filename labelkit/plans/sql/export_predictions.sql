-- The baseline run's test probabilities of the first label. (DuckDB)
with d as (
  select s.* from scores s where s.split = 'test' and s.run_id in (select run_id from training_runs where run_name = 'baseline')
  qualify row_number() over (partition by s.path order by s.logged_at) = 1
)
select path as SUBJECT_ID, scores[1] as MORTALITY from d
