-- Images, patients and mean target per side and label. (DuckDB)
with m as (
  select *, case when len(string_split(path, '/')) >= 3 then string_split(path, '/')[3] end as patient from manifest
),
s as (
  select *, case when patient is null then null when cast(concat('0x', substr(md5(concat('6250:', patient)), 1, 8)) as bigint) / 4294967296.0 < 0.75 then 'train' else 'valid' end as split from m
),
long as (select split, patient, lbl.label, case when [no_finding, enlarged_cardiomediastinum, cardiomegaly, lung_opacity, lung_lesion, edema, consolidation, pneumonia, atelectasis, pneumothorax, pleural_effusion, pleural_other, fracture, support_devices][j] is null then 0.0 when [no_finding, enlarged_cardiomediastinum, cardiomegaly, lung_opacity, lung_lesion, edema, consolidation, pneumonia, atelectasis, pneumothorax, pleural_effusion, pleural_other, fracture, support_devices][j] = -1 then 0.66 else [no_finding, enlarged_cardiomediastinum, cardiomegaly, lung_opacity, lung_lesion, edema, consolidation, pneumonia, atelectasis, pneumothorax, pleural_effusion, pleural_other, fracture, support_devices][j] end as t from s, (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label) where split is not null)
select split, label, count(*) as images, count(distinct patient) as patients, avg(t) as mean_target from long group by split, label
