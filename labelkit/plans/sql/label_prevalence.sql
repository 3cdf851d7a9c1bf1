-- Cells per label by value class. (DuckDB)
with long as (select lbl.label, [no_finding, enlarged_cardiomediastinum, cardiomegaly, lung_opacity, lung_lesion, edema, consolidation, pneumonia, atelectasis, pneumothorax, pleural_effusion, pleural_other, fracture, support_devices][j] as v from manifest, (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label))
select label,
  count(*) filter (where v = 1) as positive,
  count(*) filter (where v = 0) as negative,
  count(*) filter (where v = -1) as uncertain,
  count(*) filter (where v is null) as unmentioned,
  count(*) filter (where v is not null and (isnan(v) or v not in (1, 0, -1))) as other
from long group by label
