"""Fixed vocabularies and constants shared by the operators."""

# The fourteen findings of the chest radiograph label set, in the order in which
# manifests store them and models emit their scores.
LABELS = (
    "no_finding",
    "enlarged_cardiomediastinum",
    "cardiomegaly",
    "lung_opacity",
    "lung_lesion",
    "edema",
    "consolidation",
    "pneumonia",
    "atelectasis",
    "pneumothorax",
    "pleural_effusion",
    "pleural_other",
    "fracture",
    "support_devices",
)

# Metadata columns that precede the labels in a manifest.
MANIFEST_META = ("path", "sex", "age", "frontal_lateral", "ap_pa")

# Per-channel statistics (R, G, B) used to normalize inputs of networks
# pretrained on natural images.
PRETRAINED_MEAN = (0.485, 0.456, 0.406)
PRETRAINED_STD = (0.229, 0.224, 0.225)

# Default label policy: unmentioned findings count as negative, uncertain ones
# as a soft positive.
DEFAULT_IMPLICIT = 0.0
DEFAULT_UNCERTAIN = 0.66

# Default patient split.
DEFAULT_SEED = "6250"
DEFAULT_TRAIN_SHARE = 0.75

# Prefix under which the image source reports files of the data root.
IMAGE_PREFIX = "file:///data/xray/"
TRAIN_PREFIX = "cxr-small/train/"
