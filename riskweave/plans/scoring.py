"""Scoring and explanation jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sentences import applicant_id, document_date
from riskweave.operators.activity import token_documents
from riskweave.operators.applications import is_usable, validate
from riskweave.operators.dictionaries import (
    bad_norm_lines,
    format_norm_lines,
    get_ordered_event_codes,
    token_norms,
)
from riskweave.operators.reasons import (
    EXTENDED_TEMPLATES,
    STANDARD_TEMPLATES,
    Explainer,
)
from riskweave.operators.scoring import TokenModel, find_invalid_vectors
from riskweave.plans.common import (
    load_applications,
    load_cutoffs,
    load_events,
    build_model,
    report_rejected_rows,
)
from riskweave.sources.inputs import Inputs
from riskweave.sources.lines import NORM_FILE, read_norm_file
from riskweave.sources.tables import Target

MODEL_INPUTS = ("token_vectors", "class_weights")
REASON_INPUTS = ("norm_lines", "dictionary_lines")


def load_norms(inputs: Inputs, target: Target, strict: bool = False) -> DataFrame:
    """Load token norms. Lines with an invalid number are reported, and raise if ``strict``."""
    report_rejected_rows(target, "bad_norm_lines", bad_norm_lines(inputs["norm_lines"]))
    return token_norms(inputs["norm_lines"], strict)


def load_explainer(
    inputs: Inputs,
    target: Target,
    rank_by: str = "norm",
    extended: bool = False,
    strict: bool = False,
) -> Explainer:
    """Build the explainer; ``extended`` adds reason templates for tenure and partner tokens."""
    templates = EXTENDED_TEMPLATES if extended else STANDARD_TEMPLATES
    norms = load_norms(inputs, target, strict)
    return Explainer(norms, inputs["dictionary_lines"], rank_by, templates)


def load_model(inputs: Inputs, target: Target) -> TokenModel:
    """Load the scoring model and report invalid embeddings."""
    report_rejected_rows(
        target, "bad_token_vectors", find_invalid_vectors(inputs["token_vectors"])
    )
    return build_model(inputs)


def explain_documents(inputs: Inputs, target: Target, **options) -> DataFrame:
    """Save the top four reasons for each document.

    As in the other jobs in this module, ``options`` are passed to ``load_explainer``.
    """
    inputs.check("token_documents", *REASON_INPUTS)
    explainer = load_explainer(inputs, target, **options)
    return target.save("reasons", explainer.explain(inputs["token_documents"]))


def with_applicant(documents: DataFrame) -> DataFrame:
    """Add ``id`` and ``doc_date`` columns, parsed from the end of each document's sentence."""
    return documents.withColumns(
        {"id": applicant_id("sentence"), "doc_date": document_date("sentence")}
    )


def score_and_explain_documents(
    documents: DataFrame, model: TokenModel, explainer: Explainer
) -> DataFrame:
    """Return ``doc_id, id, doc_date, risk, reasons`` for every document."""
    explained = explainer.explain(
        with_applicant(documents), ["doc_id", "id", "doc_date"]
    )
    return explained.join(model.risk(documents), "doc_id").select(
        "doc_id", "id", "doc_date", "risk", "reasons"
    )


def score_and_explain(inputs: Inputs, target: Target, **options) -> DataFrame:
    """Save each document's applicant ID, date, risk score and reasons as one table."""
    inputs.check("token_documents", *MODEL_INPUTS, *REASON_INPUTS)
    model = load_model(inputs, target)
    explainer = load_explainer(inputs, target, **options)
    return target.save(
        "scores",
        score_and_explain_documents(inputs["token_documents"], model, explainer),
    )


def build_documents(inputs: Inputs, target: Target) -> DataFrame:
    """Build and save a token document for each application from the applicant's event history."""
    return target.save(
        "documents", token_documents(load_cutoffs(inputs), load_events(inputs, "id"))
    )


def score_applications(inputs: Inputs, target: Target, **options) -> DataFrame:
    """Save each application's risk score and reasons; quarantine rows missing an ID or cutoff."""
    inputs.check("applications", "id_histories", *MODEL_INPUTS, *REASON_INPUTS)
    model = load_model(inputs, target)
    explainer = load_explainer(inputs, target, **options)
    target.save(
        "rejected_applications", validate(load_applications(inputs).where(~is_usable()))
    )
    documents = build_documents(inputs, target)
    join_keys = ["id", "cutoff"]
    reasons = explainer.explain(documents, join_keys)
    return target.save(
        "application_scores", model.risk(documents, join_keys).join(reasons, join_keys)
    )


def load_codes(inputs: Inputs, target: Target) -> DataFrame:
    """Save the event code file as a table of codes in line order."""
    return target.save(
        "event_codes", get_ordered_event_codes(inputs["dictionary_lines"])
    )


def export_norms(inputs: Inputs, target: Target) -> DataFrame:
    """Write the model's token norms to a norm file, then reload and return them.

    The output is a directory of text part files, ``<prefix>_word_norm.csv``, with the prefix
    treated as a path.
    """
    path = target.table(NORM_FILE).name
    lines = format_norm_lines(inputs["token_vectors"])
    # Readers strip a file's leading byte-order mark, so prepend a space to tokens starting with one.
    escaped_line = F.regexp_replace("line", "\\A(?=\ufeff)", " ")
    lines.select(escaped_line).write.mode("overwrite").text(path)
    return token_norms(read_norm_file(inputs.spark, path))
