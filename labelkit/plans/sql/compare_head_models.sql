-- Holdout ROC AUC of every supplied head (DuckDB)
with f as (
  select distinct on (path) path, cast(embedding as double[]) as x from features
  where not coalesce(list_bool_or(list_transform(embedding, lambda v: isnan(v))), true)
),
h as (select distinct on (model_id, label) model_id, label, weights, bias from head_weights),
c as (
  select h.model_id, h.label, [o.no_finding, o.enlarged_cardiomediastinum, o.cardiomegaly, o.lung_opacity, o.lung_lesion, o.edema, o.consolidation, o.pneumonia, o.atelectasis, o.pneumothorax, o.pleural_effusion, o.pleural_other, o.fracture, o.support_devices][lbl.j] as y,
    1.0 / (1.0 + exp(-(list_dot_product(f.x, h.weights) + h.bias))) as score
  from f join holdout o on o.path = f.path, h join (values (1, 'no_finding'), (2, 'enlarged_cardiomediastinum'), (3, 'cardiomegaly'), (4, 'lung_opacity'), (5, 'lung_lesion'), (6, 'edema'), (7, 'consolidation'), (8, 'pneumonia'), (9, 'atelectasis'), (10, 'pneumothorax'), (11, 'pleural_effusion'), (12, 'pleural_other'), (13, 'fracture'), (14, 'support_devices')) as lbl(j, label) on lbl.label = h.label
),
a as (
select c.model_id, c.label, c.positives, c.negatives,
  case when c.positives > 0 and c.negatives > 0 then coalesce(w.u, 0) / (c.positives * c.negatives) end as auc
from (select model_id, label, count(*) filter (where y = 1) as positives, count(*) filter (where y = 0) as negatives from c group by all) c
left join (
  select p.model_id, p.label, sum(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as u
  from c p join c n on p.model_id is not distinct from n.model_id and p.label is not distinct from n.label
  where p.y = 1 and n.y = 0
  group by all
) w on c.model_id is not distinct from w.model_id and c.label is not distinct from w.label
)
select a.model_id, a.label, n.n, a.auc from a join (select model_id, label, count(*) as n from c group by all) n
  on n.model_id = a.model_id and n.label = a.label
