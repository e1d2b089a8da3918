"""Credit-application presets: column names, code lists, limits and windows.

Operators are generic; this module holds the values that tie them to the
consumer-credit origination export. Every value here is a default that callers
may override.
"""

from __future__ import annotations

import datetime as dt

# Four-part application key: household, contract, card, application number.
KEY = ["TDPRNFOY", "TDPRNCONT", "TDPRNCARTE", "TDPRNDT"]

APPLICATION_DATE = "TDPRDCREAT"
ACTIVATION_DATE = "ACTIVITE_DATE_min"
NEVER_ACTIVE = 99999999

# Company codes per entity.
ENTITY_CODES = {"A": [236, 240], "B": [133, 134, 237, 238, 239]}

# Final decision per raw status code (exact match: case and spaces count).
DECISION_CODES = {
    "ACP": ["SAN", "ENC", "FIN", "RET", "SOL", "INS"],
    "SS": ["ANN", "SS", "PRA"],
    "REF": ["REF", "RAG"],
}

FRAUD_CODES = ["CG1", "CG2"]

# Occupation codes whose income does not count as active income.
INACTIVE_OCCUPATIONS = [0, 89, 92, 94, 95, 98]

# Occupation class per occupation code (fifteen classes).
OCCUPATION_CLASSES = {
    "liberal_profession": [20, 29],
    "Farmer": [1],
    "Trader": [10, 11],
    "Artisan": [15],
    "Stallholder": [19],
    "worker": [25, 63, 64, 66, 68, 71, 72, 73, 80, 81, 86],
    "Managerial position": [28, 30, 31, 40, 41, 48, 55],
    "Employee": [50, 51, 60, 70],
    "Military": [74],
    "Retired": [90, 91],
    "Unemployed": [89, 92, 94, 98],
    "Temporary contract": [93, 96],
    "Security": [85],
    "Agricultural worker": [2],
    "Executive": [97, 99],
}
PARTNER_OTHER_CLASS = "Else"

# Two-digit years above this pivot belong to the 1900s, others to the 2000s.
YEAR_PIVOT = 23
# Calendar years that a birth date may carry.
BIRTH_YEAR_RANGE = (1678, 2262)

# Arrears history: first month on book at which stage j / litigation was reached.
HMIN_STAGE = "HMIN_R{}_min"
HMIN_CTX = "HMIN_CTX_min"
HMIN_COLUMNS = [f"HMIN_R{j}_min" for j in range(1, 7)] + ["HMIN_CTX_min"]
MONTHS_OBSERVED = "NB_MOIS_OBS"
LABEL_STAGE = 3
LABEL_HORIZON = 12

LABEL = "BP"  # 1 = good payer

# Business cleaning rules, applied in order.
AGE_RANGE = (18, 85)
JOB_SENIORITY_MAX = 55
SENIORITY_SENTINEL = 999999.0
TAX_MAX = 10000.0
INCOME_MAX = 100000.0
MEDIAN_FILL = ["Mrev_Tit", "Ancien_Banc_Tit", "Ancien_Prof_Tit", "Ratio_Ress_RAV", "Age_Tit"]
CATEGORICAL = ["MCLFCHAB1", "MCLFCSITFAM", "CSP_Tit"]
MISSING_LEVEL = "Missing"
OTHERS_LEVEL = "others"
RARE_THRESHOLD = 0.05
IQR_FACTOR = 2.0

# The columns that enter preprocessing for the scoring model.
MODEL_NUMERIC = [
    "ZCOM_SR_CL_MIMPOTS", "Mrev_Tit", "Ressource", "Charge", "Ancbanc_Tit", "Ancien_Banc_Tit",
    "Ancien_Prof_Tit", "Ratio_Ress_RAV", "Age_Tit", "Flag_Actif", "Fraudeur", "Flag_Finance",
    "Horizon_Activ",
]
MODEL_DATES = ["Gen_Demande", "Gen_Active"]

# Ordered features of the scoring model.
VAR_MODEL = [
    "Age_Tit", "Ressource", "Ancien_Banc_Tit", "Mrev_Tit", "Ancien_Prof_Tit", "ZCOM_SR_CL_MIMPOTS",
    "Charge", "Ratio_Ress_RAV", "MCLFCHAB1_L", "CSP_Tit_worker", "CSP_Tit_others", "MCLFCHAB1_P",
    "MCLFCHAB1_F", "MCLFCSITFAM_K", "MCLFCSITFAM_M", "CSP_Tit_Managerial position",
    "MCLFCSITFAM_others", "CSP_Tit_Retired", "MCLFCHAB1_others",
]
NUMERIC_FEATURES = VAR_MODEL[:8]

# Modelling and monitoring windows on Gen_Demande, bounds inclusive.
MODEL_WINDOW = (dt.date(2014, 5, 1), dt.date(2015, 12, 1))
MONITORING_WINDOW = (dt.date(2016, 1, 1), dt.date(2016, 8, 1))

# Candidate modelling periods compared by the period summary.
CANDIDATE_PERIODS = [
    ("DF1", dt.date(2014, 5, 1), dt.date(2015, 12, 1)),
    ("DF2", dt.date(2014, 5, 1), dt.date(2015, 4, 1)),
    ("DF3", dt.date(2015, 1, 1), dt.date(2015, 12, 1)),
]

SEED = 42
TEST_SHARE = 0.3
EVAL_THRESHOLD = 0.5
RELEASE_AUC = 0.70  # least AUC of a model that may be released
RELEASE_PSI = 0.2  # its score stability must stay below this
SERVING_THRESHOLD = 0.915
RISK_LIMIT = 0.03  # largest share of bad payers among approved loans
PSI_BINS = 10
PSI_EPS = 1e-6

# Boosted-tree settings of the scoring model; the last two stand in for the
# loss-reduction pruning (gamma) of the original learner.
BOOSTING = dict(maxIter=100, stepSize=0.2, maxDepth=5, featureSubsetStrategy="0.8",
                minInstancesPerNode=50, minInfoGain=0.002, seed=SEED)
FOREST = dict(numTrees=200, maxDepth=6, minInstancesPerNode=3, featureSubsetStrategy="0.8", seed=SEED)

# Display labels of the review screen.
HOUSING_LABELS = [("MCLFCHAB1_L", "Locataire"), ("MCLFCHAB1_P", "Propriétaire"),
                  ("MCLFCHAB1_F", "Hébergé par famille")]
FAMILY_LABELS = [("MCLFCSITFAM_K", "Concubinage"), ("MCLFCSITFAM_M", "Mariage")]
OCCUPATION_LABELS = [("CSP_Tit_worker", "Employé"), ("CSP_Tit_Managerial position", "Position managériale"),
                     ("CSP_Tit_Retired", "Retraité")]
OTHER_LABEL = "Autre"
GOOD_OUTCOME = "Potentiel bon payeur"
BAD_OUTCOME = "Potentiel mauvais payeur"
