-- Every manifest row under the default policy with its patient and side. (DuckDB)
with m as (
  select *, case when len(string_split(path, '/')) >= 3 then string_split(path, '/')[3] end as patient from manifest
),
s as (
  select *, case when patient is null then null when cast(concat('0x', substr(md5(concat('6250:', patient)), 1, 8)) as bigint) / 4294967296.0 < 0.75 then 'train' else 'valid' end as split from m
)
select path, sex, age, frontal_lateral, ap_pa, patient, split,
  case when no_finding is null then 0.0 when no_finding = -1 then 0.66 else no_finding end as no_finding,
  case when enlarged_cardiomediastinum is null then 0.0 when enlarged_cardiomediastinum = -1 then 0.66 else enlarged_cardiomediastinum end as enlarged_cardiomediastinum,
  case when cardiomegaly is null then 0.0 when cardiomegaly = -1 then 0.66 else cardiomegaly end as cardiomegaly,
  case when lung_opacity is null then 0.0 when lung_opacity = -1 then 0.66 else lung_opacity end as lung_opacity,
  case when lung_lesion is null then 0.0 when lung_lesion = -1 then 0.66 else lung_lesion end as lung_lesion,
  case when edema is null then 0.0 when edema = -1 then 0.66 else edema end as edema,
  case when consolidation is null then 0.0 when consolidation = -1 then 0.66 else consolidation end as consolidation,
  case when pneumonia is null then 0.0 when pneumonia = -1 then 0.66 else pneumonia end as pneumonia,
  case when atelectasis is null then 0.0 when atelectasis = -1 then 0.66 else atelectasis end as atelectasis,
  case when pneumothorax is null then 0.0 when pneumothorax = -1 then 0.66 else pneumothorax end as pneumothorax,
  case when pleural_effusion is null then 0.0 when pleural_effusion = -1 then 0.66 else pleural_effusion end as pleural_effusion,
  case when pleural_other is null then 0.0 when pleural_other = -1 then 0.66 else pleural_other end as pleural_other,
  case when fracture is null then 0.0 when fracture = -1 then 0.66 else fracture end as fracture,
  case when support_devices is null then 0.0 when support_devices = -1 then 0.66 else support_devices end as support_devices
from s
