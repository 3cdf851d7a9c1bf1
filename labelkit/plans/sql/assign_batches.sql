-- Per-epoch shuffled full batches of the train side. (DuckDB)
with m as (
  select *, case when len(string_split(path, '/')) >= 3 then string_split(path, '/')[3] end as patient from manifest
),
s as (
  select *, case when patient is null then null when cast(concat('0x', substr(md5(concat('6250:', patient)), 1, 8)) as bigint) / 4294967296.0 < 0.75 then 'train' else 'valid' end as split from m
),
e as (select s.path, e.epoch from s, range(10) e(epoch) where s.split = 'train'),
r as (
  select epoch, path, row_number() over (partition by epoch order by cast(concat('0x', substr(md5(concat('6250:', epoch, ':', path)), 1, 8)) as bigint), path) - 1 as rk,
    count(*) over (partition by epoch) as total
  from e
)
select cast(epoch as integer) as epoch, path, rk // 64 as batch from r where rk < (total // 64) * 64
