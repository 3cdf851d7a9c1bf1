-- AUC and F1 of all runs' mean test scores beside the best run's AUC. (DuckDB)
with d as (
  select * from scores where split = 'test'
  qualify row_number() over (partition by run_id, path order by logged_at, batch_id) = 1
),
tc as (
  select d.run_id, d.path, lbl.label, [h.no_finding, h.enlarged_cardiomediastinum, h.cardiomegaly, h.lung_opacity, h.lung_lesion, h.edema, h.consolidation, h.pneumonia, h.atelectasis, h.pneumothorax, h.pleural_effusion, h.pleural_other, h.fracture, h.support_devices][j] as y, d.scores[j] as score
  from d join holdout h on h.path = d.path, (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label)
),
t as (select * from tc where score is not null and not isnan(score) and y is not null),
a as (
select c.run_id, c.label, c.positives, c.negatives,
  case when c.positives > 0 and c.negatives > 0 then coalesce(w.u, 0) / (c.positives * c.negatives) end as auc
from (select run_id, label, count(*) filter (where y = 1) as positives, count(*) filter (where y = 0) as negatives from t group by all) c
left join (
  select p.run_id, p.label, sum(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as u
  from t p join t n on p.run_id is not distinct from n.run_id and p.label is not distinct from n.label
  where p.y = 1 and n.y = 0
  group by all
) w on c.run_id is not distinct from w.run_id and c.label is not distinct from w.label
),
m as (select path, label, max(y) as y, round(sum(score::decimal(38, 16))::double / count(*), 9) as score from t group by all),
e as (
  select c.label, positives, negatives, case when positives > 0 and negatives > 0 then coalesce(u, 0) / (positives * negatives) end as auc
  from (select label, count(*) filter (where y = 1) as positives, count(*) filter (where y = 0) as negatives from m group by all) c
  left join (
    select p.label, sum(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as u
    from m p join m n on p.label is not distinct from n.label where p.y = 1 and n.y = 0 group by all
  ) w on c.label is not distinct from w.label
),
f as (
  select label, count(*) as images, count(*) filter (where y = 1 and score > 0.5) as tp, count(*) filter (where y = 0 and score > 0.5) as fp,
    count(*) filter (where y = 1 and score <= 0.5) as fn
  from m group by all
)
select lbl.label, coalesce(f.images, 0) as images, e.auc,
  case when coalesce(2 * tp + fp + fn, 0) = 0 then 0.0 else 2.0 * tp / (2 * tp + fp + fn) end as f1,
  (select max(auc) from a where a.label = lbl.label) as best_run_auc
from (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label) left join f on f.label = lbl.label left join e on e.label = lbl.label
