-- Offending groups of identical manifest rows. (DuckDB)
with g as (select *, count(*) as copies from manifest group by all),
r as (
  select path, copies, case
    when path is null or not regexp_full_match(path, 'cxr-small/train/patient[0-9]{8}/study[0-9]+/view[0-9]+_(frontal|lateral)[.]jpg') then 'bad_path'
    when (no_finding is not null and (isnan(no_finding) or no_finding not in (0, 1, -1))) or (enlarged_cardiomediastinum is not null and (isnan(enlarged_cardiomediastinum) or enlarged_cardiomediastinum not in (0, 1, -1))) or (cardiomegaly is not null and (isnan(cardiomegaly) or cardiomegaly not in (0, 1, -1))) or (lung_opacity is not null and (isnan(lung_opacity) or lung_opacity not in (0, 1, -1))) or (lung_lesion is not null and (isnan(lung_lesion) or lung_lesion not in (0, 1, -1))) or (edema is not null and (isnan(edema) or edema not in (0, 1, -1))) or (consolidation is not null and (isnan(consolidation) or consolidation not in (0, 1, -1))) or (pneumonia is not null and (isnan(pneumonia) or pneumonia not in (0, 1, -1))) or (atelectasis is not null and (isnan(atelectasis) or atelectasis not in (0, 1, -1))) or (pneumothorax is not null and (isnan(pneumothorax) or pneumothorax not in (0, 1, -1))) or (pleural_effusion is not null and (isnan(pleural_effusion) or pleural_effusion not in (0, 1, -1))) or (pleural_other is not null and (isnan(pleural_other) or pleural_other not in (0, 1, -1))) or (fracture is not null and (isnan(fracture) or fracture not in (0, 1, -1))) or (support_devices is not null and (isnan(support_devices) or support_devices not in (0, 1, -1))) then 'bad_label'
    when count(*) over (partition by path) > 1 then 'conflict'
    when copies > 1 then 'repeat'
  end as reason
  from g
)
select path, reason, copies from r where reason is not null
