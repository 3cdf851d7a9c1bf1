-- Rows positive for both findings of every label pair (DuckDB)
with m as materialized (select row_number() over () as rid, * from manifest),
long as (select rid, lbl.j, lbl.label, [no_finding, enlarged_cardiomediastinum, cardiomegaly, lung_opacity, lung_lesion, edema, consolidation, pneumonia, atelectasis, pneumothorax, pleural_effusion, pleural_other, fracture, support_devices][lbl.j] as v from m, (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label)),
n as (select count(*) as rows from manifest),
pos as (select label, j, count(*) filter (where v = 1) as p from long group by all),
both_ as (
  select a.label as label_a, b.label as label_b, count(*) filter (where a.v = 1 and b.v = 1) as both
  from long a join long b on a.rid = b.rid and a.j < b.j group by all
)
select both_.label_a, both_.label_b, both_.both, pa.p as a_positive, pb.p as b_positive,
  case when pa.p * pb.p = 0 then null else both_.both * n.rows / (pa.p * pb.p) end as lift
from both_ join pos pa on pa.label = both_.label_a join pos pb on pb.label = both_.label_b, n
