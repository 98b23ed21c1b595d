"""Small input tables consisting mostly of edge-case values.

All data is synthetic, including the encounters, risk scores and intentionally malformed CSV.
"""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardcast import hospital

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

TEXT_VALUES = [
    *(None, "?", "None", "none", " ?", "", " ", f"{WIDE_SPACE}NONE\n"),
    *("\N{FULLWIDTH QUESTION MARK}", "No", "No", "Up", "Up ", "10", "9", "a", "C"),
    *("it's", "é", "\N{GRINNING FACE}", "back\\slash"),
]
AGES = [
    *(f"[{decade}-{decade + 10})" for decade in range(0, 100, 10) for _ in range(4)),
    *(
        None,
        "?",
        "70",
        "+7",
        "[ 40 - 50 )",
        "[7.5-9)",
        "90+",
        " [60-70)",
        "[-5-5)",
        "[1)0-20)",
    ),
    *("1234567890", "[30\n", "[\N{ARABIC-INDIC DIGIT SEVEN}-9)"),
]
OUTCOMES = [
    "<30",
    "\t<30 ",
    f"<30{NO_BREAK_SPACE}",
    "< 30",
    ">30",
    "NO",
    "NO",
    "NO",
    "?",
    None,
]
REMARKS = [
    None,
    "?",
    "None here",
    'she said "fine", twice\r\nthen left',
    "long, " * 4000,
]
TIMESTAMPS = [
    None,
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
]

HEADERS = {
    1: "encounter_id,patient_nbr,age,A1Cresult,time_in_hospital,remarks,readmitted",
    2: f'"Encounter Id", Patient NBR ,{WIDE_SPACE}AGE,HbA1c Result,"a ""b"",  c",Insulin,'
    "READMITTED",
    3: "hba1c_result,a1c_result,age_numeric,insulin,race,num_procedures,readmitted",
    4: "patient_nbr,number_inpatient,age,gender,change,diag_1,readmitted",
    5: "encounter_id,patient_nbr,a1cresult,a1c_result,Insulin,insulin ,readmitted",
    6: "encounter_id,encounter_id,x,y,z,w,outcome",
    7: 'encounter_id,"patient_nbr,age,ÂGE,,race,readmitted',
    8: "readmitted,never_filled",
    9: "",
}
NUMERIC_FIELDS = ["1", "2", "9", "10", " 10 ", "+3", "-4", "007", '"5"', "", "NA", "?"]
OTHER_FIELDS = [
    *("[70-80)", "None", "?", '"NULL"', "null", "Null", " NA"),
    *('""', '"a,b"', '"say ""hi"""', "a\\"),
    *(
        "2147483648",
        "9223372036854775808",
        "1.5",
        ".5e-3",
        "5.",
        "1e",
        "\t6",
        "7\n",
        '"x\ny"',
        "3",
    ),
]
MALFORMED_LINES = [
    None,
    "",
    " ",
    ",",
    '1,"unclosed',
    '1,str"ay',
    '1,"after"x',
    ' "a"',
    "1," * 7 + "1",
]


def write(output_dir):
    """Write all eight tables to ``output_dir`` as Parquet files."""
    for name, table in tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def tables():
    """Return the eight Arrow tables, keyed by name."""
    rng = random.Random(7)
    ids = rng.sample(range(-20, 3000), 400)
    history = [_make_encounter(rng, encounter_id) for encounter_id in ids[:300]]
    corrections = [{**encounter, "readmitted": "<30"} for encounter in history[:40]]
    late = [
        _make_encounter(rng, encounter_id) for encounter_id in ids[300:]
    ] + corrections
    new = [_make_encounter(rng, 5000 + index) for index in range(100)]
    new[0]["race"] = new[0]["insulin"] = "never seen before"
    delivered = pa.Table.from_pylist(
        history[:60], to_arrow_schema(hospital.ENCOUNTER_SCHEMA)
    )
    delivered = delivered.add_column(0, "row_no", [range(60)])
    delivered_columns = ["row_no", *hospital.ENCOUNTER_SCHEMA.names[2:18], "diag_1"]
    return {
        "encounters": _make_table_with_duplicates(
            rng, history + history[:1] * 150, hospital.ENCOUNTER_SCHEMA
        ),
        "late_encounters": _make_table_with_duplicates(
            rng, late, hospital.ENCOUNTER_SCHEMA
        ),
        "new_encounters": _make_table_with_duplicates(
            rng, new, hospital.NEW_ENCOUNTER_SCHEMA
        ),
        "risk_scores": _make_risk_scores(rng),
        "delivered_features": delivered.select(delivered_columns).slice(0, 50),
        "delivered_targets": delivered.select(["row_no", "readmitted"])[:9:-1],
        "export_sources": pa.table(
            {
                "source_id": list(HEADERS),
                "file_name": [f"site_{source_id}.csv" for source_id in HEADERS],
                "header": list(HEADERS.values()),
            }
        ),
        "export_lines": _make_export_lines(rng),
    }


def _make_encounter(rng, encounter_id):
    encounter = {
        name: rng.choice(TEXT_VALUES) for name in hospital.ENCOUNTER_SCHEMA.names
    }
    for name in hospital.INTEGER_FEATURES:
        encounter[name] = None if rng.random() < 0.02 else rng.randrange(15)
    return encounter | {
        "encounter_id": encounter_id,
        "patient_nbr": rng.choice([None, 0, *(rng.randrange(400) for _ in range(10))]),
        "age": rng.choice(AGES),
        "a1cresult": rng.choice([None, "None", "?"]),
        "number_emergency": 7,
        "number_inpatient": rng.choice(
            [None, -40, 2**31 - 1, 30, *range(8, 14), *range(8, 14)]
        ),
        "readmitted": rng.choice(OUTCOMES),
        "remarks": rng.choice(REMARKS),
        "discharged_at": rng.choice(TIMESTAMPS),
    }


def _make_table_with_duplicates(rng, encounters, schema):
    records = encounters + rng.sample(encounters, 20)
    rng.shuffle(records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _make_risk_scores(rng):
    invalid_scores = [None, float("nan"), -1.0, 1.5, float("inf")]
    models = {
        "smooth": lambda label: (rng.random() + (label == 1)) / 2,
        "On the grid": lambda label: rng.randrange(21) / 20,
        "crowded": lambda label: 0.5 + rng.randrange(-20, 20) * 1e-15,
        "constant": lambda label: 0.5,
        "failing": lambda label: rng.choice(invalid_scores),
        "no positives": lambda label: None if label == 1 else rng.random(),
        "no negatives": lambda label: None if label == 0 else rng.random(),
        "never held out": lambda label: rng.random(),
        "only held out": lambda label: rng.random(),
    }
    fixed_folds = {"never held out": 3, "only held out": None}
    records = []
    for encounter_id in range(4990, 5110):
        label, fold = rng.choice([0, 0, 0, 0, 1, 1, None, 2]), rng.choice(
            [None, 0, 1, 2, 3, 4]
        )
        records += [
            {
                "encounter_id": encounter_id,
                "model": model,
                "fold": fixed_folds.get(model, fold),
                "label": label,
                "score": (
                    rng.choice(invalid_scores)
                    if rng.random() < 0.05
                    else score_fn(label)
                ),
                "scored_at": rng.choice(TIMESTAMPS),
            }
            for model, score_fn in models.items()
        ]
    return pa.Table.from_pylist(records, to_arrow_schema(hospital.RISK_SCORE_SCHEMA))


def _make_export_lines(rng):
    lines = [
        (8, "12"),
        (8, " -3 "),
        (9, "1.5"),
        (9, "7"),
        (99, "of an unknown file"),
        (99, ""),
    ]
    lines.append((1, '1,2,3,4,5,"' + 'a ""quoted"" word, ' * 2000 + '",<30'))
    for source_id in range(1, 8):
        lines += [(source_id, text) for text in [*MALFORMED_LINES, HEADERS[source_id]]]
        for _ in range(40):
            fields = rng.choices(NUMERIC_FIELDS, k=2) + rng.choices(OTHER_FIELDS, k=4)
            fields.append(rng.choice(["<30", " <30", '"<30"', "NO", ""]))
            lines.append((source_id, ",".join(fields[: rng.choice([3, 7, 7, 7])])))
    lines += rng.sample(lines, 20)
    names = hospital.EXPORT_LINE_SCHEMA.names
    records = [dict(zip(names, (line_id, *line))) for line_id, line in enumerate(lines)]
    return pa.Table.from_pylist(records, to_arrow_schema(hospital.EXPORT_LINE_SCHEMA))
