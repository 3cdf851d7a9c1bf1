-- The earliest copy of each logged score key. (DuckDB)
select run_id, epoch, split, batch_id, path, scores, logged_at from scores
qualify row_number() over (partition by run_id, epoch, split, path order by logged_at, batch_id) = 1
