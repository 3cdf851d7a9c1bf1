-- Every run's targets in long form. (DuckDB)
with mdist as (select distinct * from manifest),
mclean as (select * from mdist where path in (select path from mdist group by path having count(*) = 1)),
fills as (
  select run_id, [case when list_filter(label_overrides, lambda o: o.label = 'no_finding')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'no_finding')[-1].implicit_fill else implicit_fill end,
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
    case when list_filter(label_overrides, lambda o: o.label = 'support_devices')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'support_devices')[-1].implicit_fill else implicit_fill end] as imp, [case when list_filter(label_overrides, lambda o: o.label = 'no_finding')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'no_finding')[-1].uncertain_fill else uncertain_fill end,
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
    case when list_filter(label_overrides, lambda o: o.label = 'support_devices')[-1] is not null then list_filter(label_overrides, lambda o: o.label = 'support_devices')[-1].uncertain_fill else uncertain_fill end] as unc from training_runs
),
t as (
  select f.run_id, m.path, lbl.label, [m.no_finding, m.enlarged_cardiomediastinum, m.cardiomegaly, m.lung_opacity, m.lung_lesion, m.edema, m.consolidation, m.pneumonia, m.atelectasis, m.pneumothorax, m.pleural_effusion, m.pleural_other, m.fracture, m.support_devices][j] as raw,
    case when [m.no_finding, m.enlarged_cardiomediastinum, m.cardiomegaly, m.lung_opacity, m.lung_lesion, m.edema, m.consolidation, m.pneumonia, m.atelectasis, m.pneumothorax, m.pleural_effusion, m.pleural_other, m.fracture, m.support_devices][j] is null then imp[j]
         when [m.no_finding, m.enlarged_cardiomediastinum, m.cardiomegaly, m.lung_opacity, m.lung_lesion, m.edema, m.consolidation, m.pneumonia, m.atelectasis, m.pneumothorax, m.pleural_effusion, m.pleural_other, m.fracture, m.support_devices][j] = -1 then unc[j]
         else [m.no_finding, m.enlarged_cardiomediastinum, m.cardiomegaly, m.lung_opacity, m.lung_lesion, m.edema, m.consolidation, m.pneumonia, m.atelectasis, m.pneumothorax, m.pleural_effusion, m.pleural_other, m.fracture, m.support_devices][j] end as target
  from mclean m, fills f, (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label)
)
select run_id, path, label, raw, target from t
