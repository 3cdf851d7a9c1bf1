-- The printed test summary, rounded (DuckDB)
with d as (
  select * from scores where split = 'test'
  qualify row_number() over (partition by run_id, path order by logged_at, batch_id) = 1
),
tc as (
  select d.run_id, lbl.label, h.sex, h.frontal_lateral as view, [h.no_finding, h.enlarged_cardiomediastinum, h.cardiomegaly, h.lung_opacity, h.lung_lesion, h.edema, h.consolidation, h.pneumonia, h.atelectasis, h.pneumothorax, h.pleural_effusion, h.pleural_other, h.fracture, h.support_devices][j] as y, d.scores[j] as score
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
c as (
  select run_id, label, count(*) as n, avg(-(y * (case when score > 0 then greatest(ln(score), -100) else -100 end) + (1 - y) * (case when 1 - score > 0 then greatest(ln(1 - score), -100) else -100 end))) as loss,
    count(*) filter (where y = 1 and score > 0.5) as tp, count(*) filter (where y = 0 and score > 0.5) as fp,
    count(*) filter (where y = 1 and score <= 0.5) as fn, count(*) filter (where y = 0 and score <= 0.5) as tn
  from t group by all
)
, e as (
  select c.run_id, c.label, a.auc, tp, fp, fn, tn,
    case when 2 * tp + fp + fn = 0 then 0.0 else 2.0 * tp / (2 * tp + fp + fn) end as f1
  from c join a on a.run_id = c.run_id and a.label = c.label
)
select run_id, label, round_even(auc, 3) as auc_3, round_even(f1, 3) as f1_3,
  round_even(case when tp + fn = 0 then 0.0 else tp / (tp + fn) end, 2) as tpr_2,
  round_even(case when tn + fp = 0 then 0.0 else tn / (tn + fp) end, 2) as tnr_2
from e
union all
select run_id, 'Average', round_even(avg(auc), 3), round_even(avg(f1), 3), null, null from e group by run_id
