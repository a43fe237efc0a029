"""Small synthetic standard tables covering edge cases: ties, extreme values, missing values and hot keys."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.arrow import to_arrow_schema_from_ddl
from riskloom.sources.tables import SCHEMAS
from riskloom.spec import CLINICAL_FEATURE_SPEC, COHORT_COLUMNS, SPLITS
from tests.support import NAN, record

EDGE_CASE_IDS = (-(2**62), -1, 0, 1, 2, 3, 2**31, 2**53 + 1, 2**53 + 2, 2**62)
EDGE_CASE_FIELDS = (
    "",
    "NA",
    "nan",
    " NaN ",
    '""',
    "1.0",
    '"1"',
    "-0",
    "1e0",
    "+.1e1",
    "2",
    "0.5",
    '"0,5"',
    "1,1",
    "x",
    "1e400",
)


class _EdgeCaseGenerator:
    def __init__(self):
        self.draw = random.Random(3)

    def key(self):
        """Return a random edge-case ID, skewed so that one hot key is chosen about half the time."""
        return self.draw.choice([EDGE_CASE_IDS[-2], self.draw.choice(EDGE_CASE_IDS)])

    def moment(self):
        return datetime(2025, 1, 31, 23, 59, 59) + timedelta(
            seconds=self.draw.randrange(3)
        )

    def ehr_records(self):
        for i in range(97):
            values = {
                name: self.draw.choice([None, NAN, -0.0, 0.0, 30.0, -7.5, 1e6])
                for name in CLINICAL_FEATURE_SPEC.measures
            }
            values |= {
                name: self.draw.choice([None, 0, 1, 1, -9])
                for name in CLINICAL_FEATURE_SPEC.flags
            }
            values |= {
                "age": self.draw.choice([None, -3, 0, 45, 46, 100]),
                "dr_grade": self.draw.randint(-1, 5),
            }
            yield record(2**60 + 3 * i, self.key(), self.draw.randint(0, 1), **values)

    def ehr_csv_lines(self):
        for i in range(300):
            fields = [
                self.draw.choice(EDGE_CASE_FIELDS) if self.draw.random() < 0.15 else "1"
                for _ in COHORT_COLUMNS
            ]
            line_text = ",".join(fields) + self.draw.choice(["", "\r"])
            file_name = self.draw.choice(["a.csv", "A.csv", "a.csv ", ""])
            yield {"line_no": -i, "file_name": file_name, "line_text": line_text}

    def graded_images(self):
        for i in range(40):
            id_code = self.draw.choice([None, "", "a", "a", "a.b", "A", "b ", "7"])
            yield {
                "row_no": 2**60 - i,
                "id_code": id_code,
                "diagnosis": self.draw.choice([None, -1, 0, 2, 9]),
            }

    def image_files(self):
        for file_name in (
            ".png",
            "a.png",
            "a.jpg",
            "a.b.jpg",
            "b .png",
            "A.PNG",
            "7.jpg",
            "03.jpg",
            "0.jpg",
            "jpg",
        ):
            yield {
                "file_name": file_name,
                "modified_at": self.moment(),
                "file_bytes": b"",
            }

    def predictions(self):
        edge_case_probs = [
            None,
            NAN,
            -0.0,
            0.0,
            5e-324,
            0.3,
            3 * 0.1,
            0.4,
            0.5,
            0.6,
            1 - 2**-53,
            1.0,
            1 + 2**-52,
        ]
        for i in range(900):
            yield {
                "prediction_id": i - 450,
                "model_id": self.key(),
                "record_no": self.draw.choice(
                    [None, 2**60, *3 * [2**60 + 3 * self.draw.randrange(99)]]
                ),
                "y_true": self.draw.choice([None, 2, 0, 0, 0, 1, 1]),
                "y_prob": self.draw.choice(
                    [
                        self.draw.choice(edge_case_probs),
                        0.5 + self.draw.randint(-40, 40) * 2**-53,
                    ]
                ),
                "scored_at": self.moment(),
            }

    def step_outputs(self):
        for i in range(200):
            run_id = self.key()
            n_labels = 2 if run_id == 3 else 1
            size = n_labels * self.draw.randint(1, 4)
            logits = [
                NAN,
                -0.0,
                0.0,
                1000.0,
                -1000.0,
                3e38,
                *(self.draw.randint(-20, 20) / 8 for _ in range(6)),
            ]
            batch = {
                "run_id": run_id,
                "epoch_no": i % 2,
                "split_name": self.draw.choice(SPLITS),
                "batch_no": i,
            }
            batch |= {
                "logits": self.draw.choices(logits, k=size),
                "targets": self.draw.choices([0, 1], k=size),
            }
            yield from self.draw.choice([1, 1, 9]) * [
                batch | {"n_labels": n_labels, "logged_at": self.moment()}
            ]

    def trials(self):
        for trial_id in range(-60, 60):
            yield {
                "trial_id": trial_id,
                "study_id": self.key(),
                "trial_state": self.draw.choice(
                    ["COMPLETE", "COMPLETE", "COMPLETE", "complete", "PRUNED"]
                ),
                "params": self.draw.choice([None, {"lr": self.draw.random()}]),
                "started_at": self.moment(),
            }

    def trial_scalars(self):
        for _ in range(2500):
            trial_id = self.draw.choice(
                [7, self.draw.randint(-65, 65), self.draw.randint(-65, 65)]
            )
            epoch = self.draw.randrange(300 if trial_id == 7 else 10)
            yield {
                "trial_id": trial_id,
                "epoch_no": epoch,
                "metric_name": self.draw.choice([*9 * ["val/pr_auc"], "VAL/PR_AUC"]),
                "metric_value": self.draw.choice(
                    [
                        None,
                        NAN,
                        *8 * [min(epoch // 3, 70) + self.draw.randint(0, 9) / 2],
                    ]
                ),
                "logged_at": self.moment(),
            }


def write_tables(out_dir):
    """Write every standard table to ``out_dir``. Tables with no generator (e.g. models and requests) are empty."""
    generator = _EdgeCaseGenerator()
    for name, schema in SCHEMAS.items():
        rows = list(getattr(generator, name, list)())
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema_from_ddl(schema)),
            out_dir / f"{name}.parquet",
        )
