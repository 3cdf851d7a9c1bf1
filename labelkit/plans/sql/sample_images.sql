-- The 2,000 decodable images with the smallest seeded hash. (DuckDB)
with d as (select distinct origin, height, width, nChannels from images where height > 0)
select origin, height, width, nChannels from d
order by cast(concat('0x', substr(md5(concat('6250:', origin)), 1, 8)) as bigint), origin limit 2000
