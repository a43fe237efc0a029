"""Command-line interface: ``python -m riskloom <command>``, or ``spark-submit riskloom/__main__.py <command>``.

Input paths ending in ``.parquet`` are read as Parquet tables. Other paths are read as CSV files with a header
or, for images, as a directory of files.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from riskloom.design import NO_PICTURES, Design
from riskloom.kernels.encoders import Encoder
from riskloom.model import RiskModel
from riskloom.operators import pictures
from riskloom.operators.lookalikes import split_by_image_group
from riskloom.operators.quality import QualityLimits
from riskloom.plans import (
    cohort,
    evaluation,
    oversight,
    preparation,
    runs,
    scoring,
    search,
    training,
)
from riskloom.plans.pictures import load_quality_limits, screen_images, store_images
from riskloom.runtime import repartition_if_small
from riskloom.settings import TrainSettings
from riskloom.sources.files import read_csv, read_lines, read_picture_folder
from riskloom.sources.folders import resolve_folder_uri, stream_folder
from riskloom.sources.models import (
    read_bundle_tensors,
    load_model,
    publish_checkpoint,
    load_served_model,
)
from riskloom.sources.onnx import MAP_SHAPE, read_onnx_encoder, write_onnx_encoder
from riskloom.sources.output import OutputWriter, Tables
from riskloom.sources.tables import (
    COHORT_SCHEMA,
    GRADED_SCHEMA,
    read_table,
    read_tables,
    stream_table,
)
from riskloom.spec import LABEL, SEED, SPLITS, STARTUP_TRIALS
from riskloom.streaming import intake, monitoring
from riskloom.streaming.job import StreamJob

IMAGE_STEPS = {
    "decode": pictures.decode_pictures,
    "enhance": pictures.enhance_pictures,
    "preprocess": pictures.preprocess_pictures,
    "augment": pictures.augment_pictures,
    "view": pictures.model_views,
}


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed arguments of a CLI invocation, with helpers to load its inputs."""

    spark: SparkSession
    args: argparse.Namespace

    def _read(
        self, path: str, file_reader: Callable[..., DataFrame], *options: str
    ) -> DataFrame:
        is_parquet = path.rstrip("/").endswith(".parquet")
        return (
            self.spark.read.parquet(path)
            if is_parquet
            else file_reader(self.spark, path, *options)
        )

    def cohort(self) -> DataFrame:
        extra_labels_ddl = "".join(
            f", {name} int"
            for name in getattr(self.args, "labels", ())
            if name != LABEL
        )
        return self._read(
            self.args.cohort, read_csv, COHORT_SCHEMA + extra_labels_ddl, "record_no"
        )

    def chosen_records(self, default_split: str = "all") -> DataFrame:
        """Return the full cohort or, given a training run, the records of the patients in the selected split."""
        split = self.args.split or (default_split if self.args.run else "all")
        if split == "all":
            return self.cohort()
        if not self.args.run:
            raise SystemExit("Only a training run has splits: give --run.")
        return runs.split_records(self.cohort(), self.args.run, split)

    def graded(self) -> DataFrame:
        return self._read(self.args.graded, read_csv, GRADED_SCHEMA, "row_no")

    def deliveries(self) -> DataFrame:
        return self._read(self.args.deliveries, read_lines)

    def pictures(self) -> DataFrame | None:
        return (
            self._read(self.args.pictures, read_picture_folder)
            if self.args.pictures
            else None
        )

    def table(self, option: str) -> DataFrame | None:
        path = getattr(self.args, option)
        return self.spark.read.parquet(path) if path else None

    def limits(self) -> QualityLimits | None:
        return (
            load_quality_limits(self.spark, self.args.screen)
            if self.args.screen
            else None
        )

    def stream(self, name: str) -> DataFrame:
        if not self.args.data:
            raise SystemExit("This stream reads a standard table: give --data.")
        return stream_table(self.spark, self.args.data, name, self.args.files_per_batch)

    def picture_stream(self) -> DataFrame:
        """Stream image files from the --pictures directory if given, otherwise from the standard table."""
        if not self.args.pictures:
            return self.stream("image_files")
        if uri := resolve_folder_uri(self.spark, self.args.pictures):
            return stream_folder(self.spark, uri, self.args.settle)
        raise SystemExit(
            f"{self.args.pictures} is no folder that the executors can list."
        )

    def model(self) -> RiskModel:
        if self.args.run:
            return runs.run_model(self.spark, self.args.run)
        if self.args.bundle:
            return load_model(self.spark, self.args.bundle, self.args.checkpoint)
        if self.args.registry:
            return load_served_model(
                self.spark, self.args.registry, self.args.checkpoint
            )
        raise SystemExit(
            "This command needs a model: give --run, --bundle or --registry."
        )

    def settings(self) -> TrainSettings:
        return TrainSettings(
            **{
                field.name: getattr(self.args, field.name)
                for field in fields(TrainSettings)
            }
        )

    def encoder(self) -> Encoder:
        if not self.args.pictures:
            return NO_PICTURES
        if self.args.backbone:
            return read_onnx_encoder(
                self.spark, self.args.backbone, self.args.map_shape
            )
        return self.model().encoder

    def design(self) -> Design:
        encoder = self.encoder()
        return Design(
            (
                replace(encoder, enhance_contrast=True)
                if self.args.enhance_contrast
                else encoder
            ),
            labels=tuple(self.args.labels),
            augment=self.args.augment,
            tune_encoder=self.args.tune_encoder,
        )


STREAMS: dict[str, Callable[[Run, str], StreamJob]] = {
    "deliveries": lambda run, out: intake.ingest_deliveries(
        run.stream("ehr_csv_lines"), out
    ),
    "backbone-cache": lambda run, out: intake.cache_backbone_features(
        run.picture_stream(), run.model(), out
    ),
    "requests": lambda run, out: intake.score_requests(
        run.stream("risk_requests"), run.model(), out
    ),
    "metrics": lambda run, out: monitoring.track_metrics(
        run.stream("predictions"), out
    ),
    "daily-scores": lambda run, out: monitoring.track_daily_scores(
        run.stream("predictions"), out
    ),
    "latest-risk": lambda run, out: monitoring.track_latest_risk(
        run.stream("predictions"),
        read_table(run.spark, run.args.data, "ehr_records"),
        out,
    ),
    "epoch-loss": lambda run, out: monitoring.track_epoch_loss(
        run.stream("step_outputs"), out
    ),
    "trial-watch": lambda run, out: monitoring.watch_trials(
        run.stream("trial_scalars"), out
    ),
}

OPTIONS = {
    "out": {"help": "folder for the job's tables"},
    "cohort": {"help": "cohort records"},
    "graded": {"help": "list of graded pictures"},
    "deliveries": {"help": "raw cohort CSV files"},
    "pictures": {"help": "picture files"},
    "predictions": {"help": "Parquet table of logged predictions"},
    "requests": {"help": "Parquet table of risk form submissions"},
    "data": {"help": "folder of the standard tables"},
    "run": {"help": "output folder of a training run, whose best checkpoint is used"},
    "split": {
        "choices": (*SPLITS, "all"),
        "help": "take only the patients in this split of --run",
    },
    "backbone": {
        "help": "ONNX file that turns picture tensors into feature maps; it is saved with the model"
    },
    "map_shape": {
        "type": int,
        "nargs": 3,
        "default": MAP_SHAPE,
        "help": "channels, rows and columns of its maps",
    },
    "full_size": {
        "action": "store_true",
        "help": "also write each heat map at 224 by 224",
    },
    "intervals": {
        "action": "store_true",
        "help": "also write each risk's uncertainty under dropout",
    },
    "bundle": {"help": "model bundle, such as the folder 'best' of a training run"},
    "registry": {"help": "folder with checkpoints.parquet and model_tensors.parquet"},
    "checkpoint": {
        "type": int,
        "help": "checkpoint id, by default the one with the best validation score",
    },
    "assignment": {
        "help": "Parquet table of each patient's split, such as the command 'split' writes"
    },
    "screen": {
        "help": "output folder of the command 'screen', whose limits pictures must meet"
    },
    "mapping": {
        "help": "table 'mapping' of an earlier recalibration, to apply instead of fitting anew"
    },
    "baseline": {
        "type": int,
        "help": "model id, by default the one that scored the most records",
    },
    "settle": {
        "type": float,
        "default": 10.0,
        "help": "seconds for which a file in --pictures must lie still",
    },
    "live_trials": {
        "type": int,
        "default": STARTUP_TRIALS,
        "help": "number of trials that are trained together",
    },
    "seed": {"type": int, "default": SEED},
    "size": {"type": int, "default": 2000, "help": "number of patients"},
    "trials": {
        "type": int,
        "default": 20,
        "help": "number of trials in the whole study",
    },
    "replicates": {
        "type": int,
        "default": 1000,
        "help": "number of bootstrap replicates",
    },
    "threshold": {
        "type": float,
        "help": "decision threshold, by default tuned on the records",
    },
    "name": {
        "help": "module and function in riskloom.queries, such as evaluation.subgroup_audit"
    },
    "step": {"choices": IMAGE_STEPS},
    "job": {"choices": STREAMS},
    "interval": {
        "help": "run for good with a batch this often, such as '1 minute'; by default catch up and stop"
    },
    "files_per_batch": {"type": int, "help": "most input files in one batch"},
    "labels": {"nargs": "+", "default": [LABEL], "help": "outcome columns to learn"},
    "enhance_contrast": {
        "action": "store_true",
        "help": "even out each picture's lighting first",
    },
    "augment": {
        "action": "store_true",
        "help": "augment every training picture anew in each epoch",
    },
    "tune_encoder": {
        "action": "store_true",
        "help": "let the picture encoder learn from the fine-tuning epoch on",
    },
    **{
        field.name: {"type": type(field.default), "default": field.default}
        for field in fields(TrainSettings)
    },
}
MODEL_OPTIONS = ("run", "bundle", "registry", "checkpoint")
TRAINING_OPTIONS = (
    *MODEL_OPTIONS,
    *("backbone", "map_shape", "labels", "enhance_contrast", "augment", "tune_encoder"),
    *(field.name for field in fields(TrainSettings)),
)


def generate(run: Run, out: str) -> Tables:
    """Write a synthetic cohort as CSV."""
    return cohort.write_synthetic_cohort(run.spark, out, run.args.size, run.args.seed)


def ingest(run: Run, out: str) -> Tables:
    """Load raw CSV deliveries into a typed cohort and quarantine bad lines."""
    return cohort.ingest_deliveries(run.deliveries(), out)


def export(run: Run, out: str) -> Tables:
    """Export a cohort as CSV that round-trips losslessly."""
    return cohort.export_cohort(run.cohort(), out)


def merge(run: Run, out: str) -> Tables:
    """Build a cohort from graded images, taking features from donor records in --cohort."""
    return cohort.merge_graded(
        run.graded(), run.cohort(), run.pictures(), out, run.args.seed
    )


def split(run: Run, out: str) -> Tables:
    """Split a cohort, keeping patients with near-duplicate images in the same split, for use as --assignment."""
    assignment = split_by_image_group(run.cohort(), run.pictures(), seed=run.args.seed)
    return {"assignment": OutputWriter(out).table("assignment", assignment)}


def prepare(run: Run, out: str) -> Tables:
    """Split a cohort by patient and write model-ready samples."""
    inputs = run.cohort(), run.pictures()
    return preparation.prepare_samples(
        *inputs, out, seed=run.args.seed, assignment=run.table("assignment")
    )


def process_pictures(run: Run, out: str) -> Tables:
    """Write the pixels or tensors of all readable images as a table."""
    return store_images(
        IMAGE_STEPS[run.args.step](repartition_if_small(run.pictures())), out
    )


def screen(run: Run, out: str) -> Tables:
    """Quarantine dark, low-contrast or blurry images, and save the quality thresholds for use as --screen."""
    return screen_images(run.pictures(), out, run.limits())


def train(run: Run, out: str) -> Tables:
    """Train a model or resume an interrupted run. Images are encoded by --backbone or a given model's backbone."""
    inputs = run.cohort(), run.pictures(), out, run.design(), run.settings()
    return training.train_model(*inputs, run.table("assignment"))


def merge_and_train(run: Run, out: str) -> Tables:
    """Merge graded images with donor records and train a model on the result."""
    return training.merge_and_train(
        run.graded(), run.cohort(), run.pictures(), out, run.design(), run.settings()
    )


def tune(run: Run, out: str) -> Tables:
    """Run a hyperparameter search or resume a saved study."""
    inputs = run.cohort(), run.pictures(), out, run.design(), run.settings()
    return search.search_settings(
        *inputs, run.args.trials, run.args.live_trials, run.table("assignment")
    )


def baseline(run: Run, out: str) -> Tables:
    """Fit a linear risk model as a baseline for the neural network."""
    return training.train_linear_baseline(run.cohort(), out)


def publish(run: Run, out: str) -> Tables:
    """Export a registry checkpoint as a self-contained bundle, and its image encoder as an ONNX file."""
    registry = read_tables(run.spark, run.args.registry, "checkpoints", "model_tensors")
    publish_checkpoint(*registry, f"{out}/bundle", run.args.checkpoint)
    tensors = read_bundle_tensors(run.spark, f"{out}/bundle")
    write_onnx_encoder(
        run.spark, load_model(run.spark, f"{out}/bundle").encoder, f"{out}/encoder.onnx"
    )
    return {"bundle": tensors}


def score(run: Run, out: str) -> Tables:
    """Score every record of a cohort."""
    inputs = run.chosen_records(), run.pictures(), run.model(), out
    limits = run.limits()
    tables = scoring.score_cohort(*inputs, limits)
    return (
        tables | scoring.score_with_intervals(*inputs, run.args.seed, limits)
        if run.args.intervals
        else tables
    )


def evaluate(run: Run, out: str) -> Tables:
    """Evaluate a training run on its test split, or a checkpoint on held-out records."""
    inputs = run.chosen_records("test"), run.pictures(), run.model()
    return evaluation.evaluate_model(
        *inputs, out, run.args.threshold, run.args.replicates, run.args.seed
    )


def audit(run: Run, out: str) -> Tables:
    """Evaluate every model in a prediction log."""
    inputs = run.table("predictions"), run.cohort()
    return evaluation.audit_predictions(
        *inputs, out, n_replicates=run.args.replicates, seed=run.args.seed
    )


def compare(run: Run, out: str) -> Tables:
    """Test each logged model's ROC-AUC against a baseline's, on the records that both scored."""
    return oversight.compare_models(run.table("predictions"), out, run.args.baseline)


def recalibrate(run: Run, out: str) -> Tables:
    """Convert logged scores to calibrated probabilities, and save each model's mapping for future scores."""
    return oversight.recalibrate(run.table("predictions"), out, run.table("mapping"))


def drift(run: Run, out: str) -> Tables:
    """Report weekly feature drift of the requests relative to the cohort."""
    return oversight.report_drift(run.table("requests"), run.cohort(), out)


def explain_cohort(run: Run, out: str) -> Tables:
    """Attribute every record's risk to its features and image regions."""
    inputs = run.chosen_records(), run.pictures(), run.model()
    return scoring.explain_cohort(*inputs, out, run.args.seed, run.args.full_size)


def explain_requests(run: Run, out: str) -> Tables:
    """Explain the risk of each accepted form submission and render its heat map."""
    inputs = run.table("requests"), run.model()
    tables = scoring.explain_requests(
        *inputs, out, run.args.seed
    ) | scoring.render_overlays(*inputs, out)
    return (
        tables | scoring.write_request_heat_maps(*inputs, out)
        if run.args.full_size
        else tables
    )


def stream(run: Run, out: str) -> Tables:
    """Run a streaming job over new files in a standard table or an image directory."""
    job = STREAMS[run.args.job](run, out)
    job.start(run.args.interval).awaitTermination()
    return job.current()


def query(run: Run, out: str) -> Tables:
    """Run a predefined query and write its result."""
    result = resolve_name(f"riskloom.queries.{run.args.name}")(run.spark, run.args.data)
    return {"result": OutputWriter(out).table("result", result)}


# Maps each command to its (required, optional) options.
COMMANDS = {
    generate: ((), ("size", "seed")),
    ingest: (("deliveries",), ()),
    export: (("cohort",), ()),
    merge: (("graded", "cohort", "pictures"), ("seed",)),
    split: (("cohort", "pictures"), ("seed",)),
    prepare: (("cohort",), ("pictures", "assignment", "seed")),
    screen: (("pictures",), ("screen",)),
    process_pictures: (("pictures", "step"), ()),
    train: (("cohort",), ("pictures", "assignment", *TRAINING_OPTIONS)),
    merge_and_train: (("graded", "cohort", "pictures"), TRAINING_OPTIONS),
    tune: (
        ("cohort",),
        ("pictures", "assignment", "trials", "live_trials", *TRAINING_OPTIONS),
    ),
    baseline: (("cohort",), ()),
    publish: (("registry",), ("checkpoint",)),
    score: (
        ("cohort", "pictures"),
        (*MODEL_OPTIONS, "split", "screen", "intervals", "seed"),
    ),
    evaluate: (
        ("cohort", "pictures"),
        (*MODEL_OPTIONS, "split", "threshold", "replicates", "seed"),
    ),
    audit: (("predictions", "cohort"), ("replicates", "seed")),
    compare: (("predictions",), ("baseline",)),
    recalibrate: (("predictions",), ("mapping",)),
    drift: (("requests", "cohort"), ()),
    explain_cohort: (
        ("cohort", "pictures"),
        (*MODEL_OPTIONS, "split", "full_size", "seed"),
    ),
    explain_requests: (("requests",), (*MODEL_OPTIONS, "full_size", "seed")),
    stream: (
        ("job",),
        ("data", "pictures", "settle", *MODEL_OPTIONS, "interval", "files_per_batch"),
    ),
    query: (("name", "data"), ()),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for cmd, (required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            cmd.__name__.replace("_", "-"), help=cmd.__doc__, description=cmd.__doc__
        )
        subparser.set_defaults(command=cmd)
        for name in ("out", *required, *optional):
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=name not in optional,
                **OPTIONS[name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report tables."""
    args = build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"riskloom {args.command.__name__}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
    tables = args.command(Run(spark, args), args.out)
    for name, table in tables.items():
        if name.endswith("report"):
            print(name)
            table.show(truncate=False)
    print(f"Tables in {args.out}: {', '.join(tables)}")
