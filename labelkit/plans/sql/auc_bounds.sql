-- AUC with soft targets ignored, as misses and as hits. (DuckDB)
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
s as (select run_id, epoch, split, label, count(*) filter (where y is null or y not in (0, 1)) as soft from finite group by all),
lo as (select run_id, epoch, split, label, case when y in (0, 1) then y else 0.0 end as y, case when y in (0, 1) then score else 1.0 end as score from finite),
up as (select run_id, epoch, split, label, case when y in (0, 1) then y else 1.0 end as y, case when y in (0, 1) then score else 1.0 end as score from finite),
ai as (select c.run_id, c.epoch, c.split, c.label, c.positives, c.negatives,
  case when c.positives > 0 and c.negatives > 0 then coalesce(w.u, 0) / (c.positives * c.negatives) end as auc
from (select run_id, epoch, split, label, count(*) filter (where y = 1) as positives, count(*) filter (where y = 0) as negatives from hard group by all) c
left join (
  select p.run_id, p.epoch, p.split, p.label, sum(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as u
  from hard p join hard n on p.run_id is not distinct from n.run_id and p.epoch is not distinct from n.epoch and p.split is not distinct from n.split and p.label is not distinct from n.label
  where p.y = 1 and n.y = 0
  group by all
) w on c.run_id is not distinct from w.run_id and c.epoch is not distinct from w.epoch and c.split is not distinct from w.split and c.label is not distinct from w.label),
al as (select c.run_id, c.epoch, c.split, c.label, c.positives, c.negatives,
  case when c.positives > 0 and c.negatives > 0 then coalesce(w.u, 0) / (c.positives * c.negatives) end as auc
from (select run_id, epoch, split, label, count(*) filter (where y = 1) as positives, count(*) filter (where y = 0) as negatives from lo group by all) c
left join (
  select p.run_id, p.epoch, p.split, p.label, sum(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as u
  from lo p join lo n on p.run_id is not distinct from n.run_id and p.epoch is not distinct from n.epoch and p.split is not distinct from n.split and p.label is not distinct from n.label
  where p.y = 1 and n.y = 0
  group by all
) w on c.run_id is not distinct from w.run_id and c.epoch is not distinct from w.epoch and c.split is not distinct from w.split and c.label is not distinct from w.label),
au as (select c.run_id, c.epoch, c.split, c.label, c.positives, c.negatives,
  case when c.positives > 0 and c.negatives > 0 then coalesce(w.u, 0) / (c.positives * c.negatives) end as auc
from (select run_id, epoch, split, label, count(*) filter (where y = 1) as positives, count(*) filter (where y = 0) as negatives from up group by all) c
left join (
  select p.run_id, p.epoch, p.split, p.label, sum(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as u
  from up p join up n on p.run_id is not distinct from n.run_id and p.epoch is not distinct from n.epoch and p.split is not distinct from n.split and p.label is not distinct from n.label
  where p.y = 1 and n.y = 0
  group by all
) w on c.run_id is not distinct from w.run_id and c.epoch is not distinct from w.epoch and c.split is not distinct from w.split and c.label is not distinct from w.label)
select s.run_id, s.epoch, s.split, s.label, s.soft, ai.auc as auc_ignore, al.auc as auc_lower, au.auc as auc_upper
from s
left join ai on s.run_id = ai.run_id and s.epoch is not distinct from ai.epoch and s.split = ai.split and s.label = ai.label
left join al on s.run_id = al.run_id and s.epoch is not distinct from al.epoch and s.split = al.split and s.label = al.label
left join au on s.run_id = au.run_id and s.epoch is not distinct from au.epoch and s.split = au.split and s.label = au.label
