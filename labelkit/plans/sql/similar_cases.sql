-- The ten training images most similar to each test image, with their findings. (DuckDB)
with f as (
  select distinct on (path) path, cast(embedding as double[]) as x from features
  where len(list_filter(embedding, lambda v: v is null or isnan(v))) = 0 and len(list_filter(embedding, lambda v: v <> 0)) > 0
),
m as (select * from (select distinct * from manifest) qualify count(*) over (partition by path) = 1),
pairs as (
  select q.path, m.path as neighbour,
    round(list_dot_product(q.x, t.x) / sqrt(list_dot_product(q.x, q.x)) / sqrt(list_dot_product(t.x, t.x)), 12) as similarity,
    list_filter([case when no_finding = 1 then 'no_finding' end,
      case when enlarged_cardiomediastinum = 1 then 'enlarged_cardiomediastinum' end,
      case when cardiomegaly = 1 then 'cardiomegaly' end,
      case when lung_opacity = 1 then 'lung_opacity' end,
      case when lung_lesion = 1 then 'lung_lesion' end,
      case when edema = 1 then 'edema' end,
      case when consolidation = 1 then 'consolidation' end,
      case when pneumonia = 1 then 'pneumonia' end,
      case when atelectasis = 1 then 'atelectasis' end,
      case when pneumothorax = 1 then 'pneumothorax' end,
      case when pleural_effusion = 1 then 'pleural_effusion' end,
      case when pleural_other = 1 then 'pleural_other' end,
      case when fracture = 1 then 'fracture' end,
      case when support_devices = 1 then 'support_devices' end], lambda name: name is not null) as findings
  from f q join (select distinct path from holdout) h on h.path = q.path, f t join m on m.path = t.path
  where q.path <> t.path
)
select path, row_number() over (partition by path order by similarity desc, neighbour) as rank, neighbour, similarity, findings
from pairs qualify rank <= 10
