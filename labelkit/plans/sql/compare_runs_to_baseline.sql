-- Each run's test AUC per label beside the baseline's on the same images. (DuckDB)
with d as (
  select * from scores where split = 'test'
  qualify row_number() over (partition by run_id, path order by logged_at, batch_id) = 1
),
tc as (
  select d.run_id, d.path, lbl.label, [h.no_finding, h.enlarged_cardiomediastinum, h.cardiomegaly, h.lung_opacity, h.lung_lesion, h.edema, h.consolidation, h.pneumonia, h.atelectasis, h.pneumothorax, h.pleural_effusion, h.pleural_other, h.fracture, h.support_devices][j] as y, d.scores[j] as score
  from d join holdout h on h.path = d.path, (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label)
),
t as (select * from tc where score is not null and not isnan(score) and y is not null),
base as (select min(run_id) as run_id from training_runs where run_name = 'baseline'),
pairs as (
  select a.run_id, a.label, a.path, a.y, a.score, b.score as old
  from (select * from t where run_id <> (select run_id from base)) a
  join (select * from t where run_id = (select run_id from base)) b on a.path = b.path and a.label = b.label
  where a.y in (0, 1)
),
shares as (
  select p.run_id, p.label, p.path, p.y,
    avg(case when p.score = n.score then 0.5 when (p.score > n.score) = (p.y = 1) then 1.0 else 0.0 end) as new_share,
    avg(case when p.old = n.old then 0.5 when (p.old > n.old) = (p.y = 1) then 1.0 else 0.0 end) as old_share
  from pairs p join pairs n on p.run_id = n.run_id and p.label = n.label and p.y <> n.y group by all
),
counts as (select run_id, label, count(*) filter (where y = 1) as positives, count(*) filter (where y = 0) as negatives from pairs group by all),
s as (
  select run_id, label, avg(new_share) filter (where y = 1) as auc, avg(old_share) filter (where y = 1) as baseline_auc,
    var_samp(new_share - old_share) filter (where y = 1) as d, var_samp(new_share - old_share) filter (where y = 0) as e
  from shares group by all
),
r as (
  select g.run_id, lbl.label, coalesce(positives, 0) as positives, coalesce(negatives, 0) as negatives, auc, baseline_auc,
    case when positives > 1 and negatives > 1 then sqrt(d / positives + e / negatives) end as std_error
  from (select distinct run_id from scores where split = 'test' and run_id <> (select run_id from base)) g
  join (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label) on true
  left join counts c on c.run_id = g.run_id and c.label = lbl.label
  left join s on s.run_id = g.run_id and s.label = lbl.label
)
select *, auc - baseline_auc - 1.96 * std_error as low, auc - baseline_auc + 1.96 * std_error as high from r
