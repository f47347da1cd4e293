"""Run configuration, validated on construction."""

from dataclasses import asdict, dataclass, replace
from datetime import date

from grossup.errors import SettingsError
from grossup.questionnaire import BUSINESS, NONPROFIT

IF_EXISTS_MODES = ("refuse", "reuse", "replace")

# Settings that don't affect the contents of any stage table.
OPERATIONAL_SETTINGS = frozenset(
    """folder layout_folder year run run_date outputs existing seed strict least_donors
    stream_batch_bytes state_partitions compress_large_exports""".split()
)


@dataclass(frozen=True)
class Clips:
    """Fractions of the largest and smallest returns in each sampling cell to flag as outliers."""

    upper: float = 0.05
    lower: float = 0.0

    def __post_init__(self) -> None:
        if not (self.upper >= 0 and self.lower >= 0):
            raise SettingsError(f"outlier clips must not be negative: {self}")
        if self.upper + self.lower >= 1:
            raise SettingsError(f"outlier clips must total less than 1: {self}")


@dataclass(frozen=True)
class Trim:
    """Percentages trimmed from each tail of an imputation class with more than ``threshold`` positive values."""

    lower_percent: float = 15
    upper_percent: float = 15
    threshold: int = 10

    def __post_init__(self) -> None:
        if not (
            self.lower_percent >= 0 and self.upper_percent >= 0 and self.threshold >= 0
        ):
            raise SettingsError(f"trimming settings must not be negative: {self}")
        if self.lower_percent + self.upper_percent >= 100:
            raise SettingsError(f"trimming must leave part of a class: {self}")


@dataclass(frozen=True)
class Settings:
    """Configuration for a single survey run.

    Attributes:
        folder: Output folder for tables and files. Defaults to a new folder under ``spark.checkpoint.dir``.
        frozen_version: Read this frozen version from ``folder`` instead of the ``frozen_responses`` input.
        from_snapshot: Estimate from the latest snapshot instead of a frozen version.
        review_folder: Read the annotated review CSV files from this folder instead of the ``analyst_edits`` input.
        layout_folder: Folder of layout overrides. An export uses the layout in ``<output>.csv`` if that file exists.
        text_references: Treat unit references as strings instead of integers.
        survey_type: ``business`` or ``nonprofit``.
        year, run, run_date: Used in output file names and frozen version metadata. Reuse ``run`` only for a restart.
        clips: Fractions of returns to flag as outliers.
        trim: Trimming parameters for class means and growth links.
        least_ratios: Minimum number of ratios after trimming for a growth link; with fewer, the link defaults to 1.
        expansion_donors: A class needs more than this many positive donors to expand short forms from its own data.
        least_donors: Minimum number of answers to a new question for a class to impute it from its own data.
        open_questionnaire: Keep the answers to undeclared questions through staging, freezing, review and estimation.
        check_postcodes: During staging, set postcodes that are missing from the postcode directory to null.
        use_backdata: Carry forward the previous period's rows for non-responders.
        carry_short_forms: Also carry forward census short forms. Disable when the backdata has none.
        use_second_source: Include Northern Ireland in the business outputs.
        use_analyst_flags: Apply manual trims and outlier overrides.
        constructions, reference_list, postcode_corrections, second_source_corrections: Apply these analyst files.
        fill_zeros: Before estimation, zero-fill the missing components of zero totals on corrected and clear rows.
        fill_all_passes: Propagate those zeros through every dependent identity instead of making a single pass.
        outputs: Names of the outputs to write, or ``None`` for the survey's defaults.
        existing: How the table-per-stage estimate handles completed tables: ``refuse``, ``reuse`` or ``replace``.
        seed: Random seed for bootstrap sampling and cross-validation folds.
        strict: Fail on invalid data instead of quarantining and reporting it.
        stream_batch_bytes: Maximum input bytes per micro-batch while a stream works through a backlog.
        state_partitions: Number of state store partitions for a new stream. Cannot be changed afterwards.
        compress_large_exports: Gzip the CSV files exported from large tables.
    """

    folder: str | None = None
    frozen_version: int | None = None
    from_snapshot: bool = False
    review_folder: str | None = None
    layout_folder: str | None = None
    text_references: bool = False
    survey_type: str = BUSINESS
    year: int = 2023
    run: int = 2
    run_date: date = date(2024, 10, 1)
    clips: Clips = Clips()
    trim: Trim = Trim()
    least_ratios: int = 3
    expansion_donors: int = 3
    least_donors: int = 3
    open_questionnaire: bool = False
    check_postcodes: bool = True
    use_backdata: bool = True
    carry_short_forms: bool = True
    use_second_source: bool = True
    use_analyst_flags: bool = True
    constructions: bool = False
    reference_list: bool = False
    postcode_corrections: bool = False
    second_source_corrections: bool = True
    fill_zeros: bool = False
    fill_all_passes: bool = False
    outputs: tuple[str, ...] | None = None
    existing: str = "refuse"
    seed: int = 0
    strict: bool = False
    stream_batch_bytes: int = 8 << 30
    state_partitions: int | None = None
    compress_large_exports: bool = True

    def __post_init__(self) -> None:
        if self.survey_type not in (BUSINESS, NONPROFIT):
            raise SettingsError(
                f"survey_type must be {BUSINESS} or {NONPROFIT}, not {self.survey_type!r}"
            )
        if not 1000 <= self.year <= 9999:
            raise SettingsError(f"year must have four digits, not {self.year}")
        if self.run < 1:
            raise SettingsError(f"run must be positive, not {self.run}")
        if self.least_ratios < 1 or self.expansion_donors < 0 or self.seed < 0:
            raise SettingsError(
                "least_ratios must be positive, and expansion_donors and seed must not be negative"
            )
        if self.least_donors < 1:
            raise SettingsError(
                f"least_donors must be positive, not {self.least_donors}"
            )
        if any(
            size < 1 for size in (self.stream_batch_bytes, self.state_partitions or 1)
        ):
            raise SettingsError("a stream's batch size and partitions must be positive")
        if self.existing not in IF_EXISTS_MODES:
            raise SettingsError(
                f"existing must be one of {IF_EXISTS_MODES}, not {self.existing!r}"
            )

    @property
    def is_business(self) -> bool:
        return self.survey_type == BUSINESS

    @property
    def stamp(self) -> str:
        """Run date and run number, e.g. ``24-10-01_v2``."""
        return f"{self.run_date:%y-%m-%d}_v{self.run}"

    @property
    def method(self) -> dict[str, str]:
        """Settings that affect the stage tables and must therefore match on restart."""
        return {
            name: str(value)
            for name, value in asdict(self).items()
            if name not in OPERATIONAL_SETTINGS
        }

    def live(self) -> "Settings":
        """Return a copy that reads the latest snapshot and applies all analyst corrections."""
        return replace(
            self,
            from_snapshot=True,
            constructions=True,
            reference_list=True,
            postcode_corrections=True,
        )

    def for_survey(self, survey_type: str) -> "Settings":
        return replace(self, survey_type=survey_type)

    def file_name(self, output: str) -> str:
        """Return the export file name for ``output``, e.g. ``2023_long_form_24-10-01_v2.csv``."""
        prefix = "" if self.is_business else "PNP_"
        return f"{prefix}{self.year}_{output}_{self.stamp}.csv"


DEFAULT_SETTINGS = Settings()
