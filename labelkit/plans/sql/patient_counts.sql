-- Images and distinct studies per patient. (DuckDB)
with p as (
  select case when len(string_split(path, '/')) >= 3 then string_split(path, '/')[3] end as patient, case when len(string_split(path, '/')) >= 4 then string_split(path, '/')[4] end as study from manifest
)
select patient, count(*) as images, count(distinct study) as studies from p where patient is not null group by patient
