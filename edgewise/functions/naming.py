"""File-name and subject-label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIDECAR_SUFFIX = "timeseries.json"
MATRIX_SUFFIX = "desc-correlation_matrix.tsv"

# A catalogued run file: sub-<label>_<ses>_task-<task>_run-<n>_feature-<strategy>_atlas-<atlas>_<suffix>,
# every entity value free of '_' and '/'.  Groups: subject, session, task, run, strategy, atlas, suffix.
RUN_FILE_PATTERN = (
    r"^(sub-[^_/]+)_([^_/]+)_task-([^_/]+)_run-([^_/]+)_feature-([^_/]+)_atlas-([^_/]+)_"
    r"(timeseries\.json|desc-correlation_matrix\.tsv)\z"
)
# Any file that a study reads: <subject>_*feature-<strategy>_*_timeseries.json and
# <subject>_*feature-<strategy>_*desc-correlation_matrix.tsv, whatever other parts the name has.  Groups: subject, strategy.
STUDY_FILE_PATTERNS = {
    SIDECAR_SUFFIX: r"(?s)^(sub-[^_]+)_.*?feature-([^_]+)_.*_timeseries\.json\z",
    MATRIX_SUFFIX: r"(?s)^(sub-[^_]+)_.*?feature-([^_]+)_.*desc-correlation_matrix\.tsv\z",
}


def subject_label(participant_id: Column | str) -> Column:
    """The subject label used in file names: the id itself when it starts with 'sub-', else 'sub-' + id."""
    pid = F.col(participant_id) if isinstance(participant_id, str) else participant_id
    return F.when(pid.startswith("sub-"), pid).otherwise(F.concat(F.lit("sub-"), pid))


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def run_file_entities(path: Column | str) -> dict[str, Column]:
    """Entity columns parsed from a run file path; all empty strings when the name does not match."""
    name = file_name(path)
    group = {"subject": 1, "session": 2, "task": 3, "run": 4, "strategy": 5, "atlas": 6, "suffix": 7}
    return {k: F.regexp_extract(name, RUN_FILE_PATTERN, g) for k, g in group.items()}


def name_part(name: Column, key: str) -> Column:
    """Value of the first `<key>-<value>` part of a file name, wherever it stands; NULL if there is none."""
    return F.nullif(F.regexp_extract(name, f"_{key}-([^_]+)_", 1), F.lit(""))


def study_file_entities(path: Column | str, suffix: str) -> dict[str, Column]:
    """Entity columns of a file that studies read, from parts in any number and order.

    subject and strategy are empty strings when the name does not match.  The other parts are optional and NULL when
    absent; a session keeps its `ses-`, as in the catalogue.
    """
    name = file_name(path)
    subject, strategy = (F.regexp_extract(name, STUDY_FILE_PATTERNS[suffix], g) for g in (1, 2))
    return {
        "subject": subject, "session": F.concat(F.lit("ses-"), name_part(name, "ses")), "task": name_part(name, "task"),
        "run": name_part(name, "run"), "strategy": strategy, "atlas": name_part(name, "atlas"),
    }
