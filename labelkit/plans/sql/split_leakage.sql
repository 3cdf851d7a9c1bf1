-- Patients scored on both sides of a run. (DuckDB)
with s as (
  select distinct run_id, case when len(string_split(path, '/')) >= 3 then string_split(path, '/')[3] end as patient, split, path from scores where split in ('train', 'valid')
)
select run_id, patient, count(*) filter (where split = 'train') as train_images, count(*) filter (where split = 'valid') as valid_images
from s where patient is not null group by all
having count(*) filter (where split = 'train') > 0 and count(*) filter (where split = 'valid') > 0
