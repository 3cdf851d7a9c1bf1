-- Actual-by-predicted counts and row rates, empty cells kept. (DuckDB)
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
g as (
  select run_id, epoch, split, label,
    count(*) filter (where y = 0 and score <= 0.5 and not isnan(score)) as c00,
    count(*) filter (where y = 0 and score > 0.5 and not isnan(score)) as c01,
    count(*) filter (where y = 1 and score <= 0.5 and not isnan(score)) as c10,
    count(*) filter (where y = 1 and score > 0.5 and not isnan(score)) as c11
  from cells group by all
),
l as (
  select run_id, epoch, split, label, 0 as actual, 0 as predicted, c00 as n, c00 + c01 as tot from g
  union all select run_id, epoch, split, label, 0, 1, c01, c00 + c01 from g
  union all select run_id, epoch, split, label, 1, 0, c10, c10 + c11 from g
  union all select run_id, epoch, split, label, 1, 1, c11, c10 + c11 from g
)
select run_id, epoch, split, label, actual, predicted, n, case when tot = 0 then 0.0 else n / tot end as rate from l
