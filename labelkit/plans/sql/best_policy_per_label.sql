-- Validation and test AUC of each label policy per finding, with the best policy marked. (DuckDB)
with dedup as (
  select * from scores
  qualify row_number() over (partition by run_id, epoch, split, path order by logged_at, batch_id) = 1
),
mdist as (select distinct * from manifest),
mclean as (select * from mdist where path in (select path from mdist group by path having count(*) = 1)),
targets as (
  select path, 'manifest' as src, [no_finding, enlarged_cardiomediastinum, cardiomegaly, lung_opacity, lung_lesion, edema, consolidation, pneumonia, atelectasis, pneumothorax, pleural_effusion, pleural_other, fracture, support_devices] as raw from mclean
  union all
  select path, 'holdout' as src, [no_finding, enlarged_cardiomediastinum, cardiomegaly, lung_opacity, lung_lesion, edema, consolidation, pneumonia, atelectasis, pneumothorax, pleural_effusion, pleural_other, fracture, support_devices] as raw from holdout
),
fills as (
  select run_id,
    [case when list_filter(label_overrides, lambda o: o.label = 'no_finding')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'no_finding')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'enlarged_cardiomediastinum')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'enlarged_cardiomediastinum')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'cardiomegaly')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'cardiomegaly')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'lung_opacity')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'lung_opacity')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'lung_lesion')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'lung_lesion')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'edema')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'edema')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'consolidation')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'consolidation')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'pneumonia')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'pneumonia')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'atelectasis')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'atelectasis')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'pneumothorax')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'pneumothorax')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'pleural_effusion')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'pleural_effusion')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'pleural_other')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'pleural_other')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'fracture')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'fracture')[-1].implicit_fill else implicit_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'support_devices')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'support_devices')[-1].implicit_fill else implicit_fill end] as imp,
    [case when list_filter(label_overrides, lambda o: o.label = 'no_finding')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'no_finding')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'enlarged_cardiomediastinum')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'enlarged_cardiomediastinum')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'cardiomegaly')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'cardiomegaly')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'lung_opacity')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'lung_opacity')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'lung_lesion')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'lung_lesion')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'edema')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'edema')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'consolidation')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'consolidation')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'pneumonia')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'pneumonia')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'atelectasis')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'atelectasis')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'pneumothorax')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'pneumothorax')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'pleural_effusion')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'pleural_effusion')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'pleural_other')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'pleural_other')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'fracture')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'fracture')[-1].uncertain_fill else uncertain_fill end,
    case when list_filter(label_overrides, lambda o: o.label = 'support_devices')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'support_devices')[-1].uncertain_fill else uncertain_fill end] as unc
  from training_runs
),
srows as (
  select d.run_id, d.epoch, d.split, d.batch_id, d.path, d.scores, t.raw, t.src, f.imp, f.unc
  from dedup d
  join targets t on t.path = d.path and t.src = case when d.split = 'test' then 'holdout' else 'manifest' end
  left join fills f on f.run_id = d.run_id
),
cells as (
  select run_id, epoch, split, batch_id, path, lbl.label,
    case when src = 'holdout' then raw[j] when raw[j] is null then imp[j] when raw[j] = -1 then unc[j] else raw[j] end as y,
    scores[j] as score
  from srows, (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label)
),
finite as (select * from cells where score is not null and not isnan(score)),
hard as (select * from finite where y in (0, 1)),
conv as (
  select run_id, epoch, split, batch_id, label,
    case when y in (0, 1) then y else 0.0 end as y,
    case when y in (0, 1) then score else 1.0 end as score
  from finite
),
sizes as (select run_id, epoch, split, batch_id, label, count(*) as n from conv group by all),
padded as (
  select run_id, epoch, split, batch_id, label, y, score from conv
  union all select run_id, epoch, split, batch_id, label, 0.0, 1.0 from sizes
  union all select run_id, epoch, split, batch_id, label, 1.0, 0.0 from sizes
),
pa as (
select c.run_id, c.epoch, c.split, c.batch_id, c.label, c.positives, c.negatives,
  case when c.positives > 0 and c.negatives > 0 then coalesce(w.u, 0) / (c.positives * c.negatives) end as auc
from (select run_id, epoch, split, batch_id, label, count(*) filter (where y = 1) as positives, count(*) filter (where y = 0) as negatives from padded group by all) c
left join (
  select p.run_id, p.epoch, p.split, p.batch_id, p.label, sum(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as u
  from padded p join padded n on p.run_id is not distinct from n.run_id and p.epoch is not distinct from n.epoch and p.split is not distinct from n.split and p.batch_id is not distinct from n.batch_id and p.label is not distinct from n.label
  where p.y = 1 and n.y = 0
  group by all
) w on c.run_id is not distinct from w.run_id and c.epoch is not distinct from w.epoch and c.split is not distinct from w.split and c.batch_id is not distinct from w.batch_id and c.label is not distinct from w.label
),
bpa as (
  select s.run_id, s.epoch, s.split, s.batch_id, s.label, s.n, pa.auc * (s.n + 2) / s.n as auc
  from sizes s join pa on s.run_id = pa.run_id and s.epoch is not distinct from pa.epoch and s.split = pa.split
    and s.batch_id = pa.batch_id and s.label = pa.label
),
bl as (
  select run_id, epoch, split, batch_id, count(distinct path) as rows, avg(-(y * (case when score > 0 then greatest(ln(score), -100) else -100 end) + (1 - y) * (case when 1 - score > 0 then greatest(ln(1 - score), -100) else -100 end))) as loss
  from finite group by all
),
ba as (select run_id, epoch, split, batch_id, avg(auc) as auc from bpa group by all),
b as (
  select bl.*, ba.auc from bl left join ba on bl.run_id = ba.run_id and bl.epoch is not distinct from ba.epoch
    and bl.split = ba.split and bl.batch_id = ba.batch_id
),
em as (
  select run_id, epoch, split, count(*) as batches, sum(rows * loss) / sum(rows) as loss, sum(rows * auc) / sum(rows) as auc
  from b group by all
),
best as (
  select run_id, epoch, auc from em where split = 'valid' and auc is not null
  qualify row_number() over (partition by run_id order by round(auc / 1e-12) desc, epoch) = 1
),
r as (
  select s.run_id, lbl.label, raw[j] as y, s.scores[j] as score
  from srows s join best on best.run_id = s.run_id and best.epoch = s.epoch, (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label)
  where s.split = 'valid' and raw[j] in (0, 1) and s.scores[j] is not null and not isnan(s.scores[j])
),
va as (
  select c.run_id, c.label, positives, negatives, case when positives > 0 and negatives > 0 then coalesce(u, 0) / (positives * negatives) end as auc
  from (select run_id, label, count(*) filter (where y = 1) as positives, count(*) filter (where y = 0) as negatives from r group by all) c
  left join (
    select p.run_id, p.label, sum(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as u
    from r p join r n on p.run_id is not distinct from n.run_id and p.label is not distinct from n.label where p.y = 1 and n.y = 0 group by all
  ) w on c.run_id is not distinct from w.run_id and c.label is not distinct from w.label
),
d as (
  select * from scores where split = 'test'
  qualify row_number() over (partition by run_id, path order by logged_at, batch_id) = 1
),
tc as (
  select d.run_id, lbl.label, h.sex, h.frontal_lateral as view, [h.no_finding, h.enlarged_cardiomediastinum, h.cardiomegaly, h.lung_opacity, h.lung_lesion, h.edema, h.consolidation, h.pneumonia, h.atelectasis, h.pneumothorax, h.pleural_effusion, h.pleural_other, h.fracture, h.support_devices][j] as y, d.scores[j] as score
  from d join holdout h on h.path = d.path, (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label)
),
t as (select * from tc where score is not null and not isnan(score) and y is not null),
ta as (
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
p as (
  select f.run_id, lbl.label, imp[j] as implicit_fill, unc[j] as uncertain_fill, va.auc as valid_auc, ta.auc as test_auc
  from fills f join best on best.run_id = f.run_id join (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label) on true
  left join va on va.run_id = f.run_id and va.label = lbl.label left join ta on ta.run_id = f.run_id and ta.label = lbl.label
),
q as (select label, implicit_fill, uncertain_fill, count(*) as runs, avg(valid_auc) as valid_auc, avg(test_auc) as test_auc from p group by all)
select *, coalesce(max(valid_auc) over (partition by label) - valid_auc < 1e-9, false) as chosen from q
