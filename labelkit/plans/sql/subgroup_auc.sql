-- Test AUC per sex and view subgroup. (DuckDB)
with d as (
  select * from scores where split = 'test'
  qualify row_number() over (partition by run_id, path order by logged_at, batch_id) = 1
),
tc as (
  select d.run_id, lbl.label, h.sex, h.frontal_lateral as view, [h.no_finding, h.enlarged_cardiomediastinum, h.cardiomegaly, h.lung_opacity, h.lung_lesion, h.edema, h.consolidation, h.pneumonia, h.atelectasis, h.pneumothorax, h.pleural_effusion, h.pleural_other, h.fracture, h.support_devices][j] as y, d.scores[j] as score
  from d join holdout h on h.path = d.path, (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label)
),
t as (select * from tc where score is not null and not isnan(score) and y is not null)
select c.run_id, c.label, c.sex, c.view, c.positives, c.negatives,
  case when c.positives > 0 and c.negatives > 0 then coalesce(w.u, 0) / (c.positives * c.negatives) end as auc
from (select run_id, label, sex, view, count(*) filter (where y = 1) as positives, count(*) filter (where y = 0) as negatives from t group by all) c
left join (
  select p.run_id, p.label, p.sex, p.view, sum(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as u
  from t p join t n on p.run_id is not distinct from n.run_id and p.label is not distinct from n.label and p.sex is not distinct from n.sex and p.view is not distinct from n.view
  where p.y = 1 and n.y = 0
  group by all
) w on c.run_id is not distinct from w.run_id and c.label is not distinct from w.label and c.sex is not distinct from w.sex and c.view is not distinct from w.view
