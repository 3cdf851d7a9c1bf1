-- Each distinct patient's hash bucket and side. (DuckDB)
with p as (select distinct case when len(string_split(path, '/')) >= 3 then string_split(path, '/')[3] end as patient from manifest)
select patient, cast(concat('0x', substr(md5(concat('6250:', patient)), 1, 8)) as bigint) / 4294967296.0 as bucket, case when cast(concat('0x', substr(md5(concat('6250:', patient)), 1, 8)) as bigint) / 4294967296.0 < 0.75 then 'train' else 'valid' end as split
from p where patient is not null
