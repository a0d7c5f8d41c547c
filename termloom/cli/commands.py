"""CLI command definitions: the inputs, job and options for each command."""

from collections.abc import Callable
from typing import NamedTuple

from termloom.cli.request import Request
from termloom.errors import BadLinesError
from termloom.functions.text import DEFAULT_STRIP_PATTERN, PUNCTUATION_PATTERN
from termloom.jobs import (
    core,
    exporting,
    full_run,
    loading,
    migrating,
    modelling,
    named_run,
    updating,
)
from termloom.jobs.output import Output
from termloom.learning.logistic import LogisticModel
from termloom.operators import concordance, summaries
from termloom.queries import catalog
from termloom.sources import layouts
from termloom.streaming import articles, files, matrices
from termloom.streaming.base import StreamJob


class Command(NamedTuple):
    """A handler that takes a :class:`Request`, and the names of its options in :data:`OPTIONS`."""

    run: Callable[..., None]
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}

# Options forwarded to the job as keyword arguments. If omitted, the job's own default applies.
SETTING_OPTIONS = {
    "min_total": {"type": int, "help": "occurrences that a term needs overall"},
    "k": {"type": int, "help": "how many terms, lines, clusters, topics or components"},
    "context": {"type": int, "help": "words to show on either side of a match"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "sort": {
        "action": "store_true",
        "help": "save the lines in the text order of their keys",
    },
    "text_ids": {"action": "store_true", "help": "ids may be names instead of numbers"},
    "decompress": {"action": "store_true", "help": "unpack the files named like *.gz"},
    "stop_after": {
        "choices": list(full_run.STAGE_FORMATS),
        "help": "the last stage to run",
    },
}
_WORD_LIST_HELP = "text file or table; by default it is looked for in <input>/_ignored"
OPTIONS = SETTING_OPTIONS | {
    "stop_words": {"help": _WORD_LIST_HELP},
    "term_dictionary": {"help": _WORD_LIST_HELP},
    "doc_dictionary": {"help": _WORD_LIST_HELP},
    "words": {
        "choices": ["cleaned", "stemmed"],
        "help": "strip punctuation, or stem as well",
    },
    "layout": {"choices": list(layouts.LAYOUTS_BY_NAME), "required": True},
    "weights": {
        "required": True,
        "help": "output folder of a tfidf run, or a table of its lines",
    },
    "model": {"required": True, "help": "the model folder that train-classifier saved"},
    "batch": {
        "required": True,
        "help": "a name; a batch of this name is only ever added once",
    },
    "matrix": {
        "required": True,
        "help": "count matrix with the ids of the term dictionary",
    },
    "changes": {"required": True, "help": "table of file changes"},
    "searches": {"required": True, "help": "table of saved searches"},
    "name": {
        "choices": sorted(catalog.all_queries()),
        "required": True,
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "interval": {
        "help": "keep running, with a batch every e.g. '1 minute'; else drain and stop"
    },
    "files_per_batch": {"type": int, "help": "by default, batches are bounded by size"},
    "export": {
        "help": "a new folder in which to save the resulting state as a plain table"
    },
    "text": {
        "action": "store_true",
        "help": "the arriving files are text, not Parquet",
    },
}

_TERM_LIST_OPTIONS = ("stop_words", "term_dictionary")
_WORD_LIST_OPTIONS = (*_TERM_LIST_OPTIONS, "doc_dictionary")
_STREAM_OPTIONS = ("interval", "files_per_batch", "export")


def _register_command(*options: str) -> Callable:
    def register(handler: Callable[..., None]) -> Callable[..., None]:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(handler, options)
        return handler

    return register


@_register_command(*_WORD_LIST_OPTIONS, "words", "sort")
def count(request: Request, **settings) -> None:
    """Build a count matrix from articles."""
    word_mode = request.arguments.words
    job_args = (request.corpus(), request.lexicon(), request.output)
    if word_mode == "stemmed":
        core.count_stems(*job_args, **settings)
    else:
        pattern = (
            PUNCTUATION_PATTERN if word_mode == "cleaned" else DEFAULT_STRIP_PATTERN
        )
        core.count_corpus(*job_args, pattern, **settings)


@_register_command("min_total", "strict", "sort", "text_ids")
def prune(request: Request, **settings) -> None:
    """Remove rare terms from a count matrix."""
    core.prune_matrix(request.read("count_lines"), request.output, **settings)


@_register_command("k", "strict", "text_ids")
def top(request: Request, **settings) -> None:
    """Find the most frequent terms in a count or pruned matrix."""
    core.rank_matrix(request.read("count_lines"), request.output, **settings)


@_register_command("strict", "sort", "text_ids")
def tfidf(request: Request, **settings) -> None:
    """Compute TF-IDF weights from a pruned matrix."""
    core.weigh_matrix(request.read("pruned_lines"), request.output, **settings)


@_register_command(*_WORD_LIST_OPTIONS, "min_total", "k", "stop_after", "sort")
def run(request: Request, **settings) -> None:
    """Run count, prune, top and tfidf on articles; rerun the command to resume."""
    full_run.run_stages(request.corpus(), request.lexicon(), request.output, **settings)


@_register_command("min_total", "k", "strict")
def run_named(request: Request, **settings) -> None:
    """Run prune, top and tfidf on a count matrix with string document ids; output is sorted."""
    named_run.run_named_matrix(request.read("count_lines"), request.output, **settings)


@_register_command(*_WORD_LIST_OPTIONS, "min_total", "sort")
def corpus_tfidf(request: Request, **settings) -> None:
    """Compute pruned TF-IDF weights directly from articles."""
    core.weigh_corpus(request.corpus(), request.lexicon(), request.output, **settings)


@_register_command(*_TERM_LIST_OPTIONS, "k", "min_total")
def corpus_top(request: Request, **settings) -> None:
    """Find the most frequent terms directly from articles."""
    core.rank_corpus(request.corpus(), request.lexicon(), request.output, **settings)


@_register_command("min_total")
def table_tfidf(request: Request, **settings) -> None:
    """Compute a TF-IDF table from a (doc_id, text) table without dictionaries."""
    core.weigh_documents(request.read("documents"), request.output, **settings)


@_register_command("decompress")
def load_corpus(request: Request, **settings) -> None:
    """Load a directory tree of articles into a table of lines."""
    loading.load_corpus(
        request.spark, request.arguments.input, request.output, **settings
    )


@_register_command(*_WORD_LIST_OPTIONS)
def load_lists(request: Request) -> None:
    """Load a corpus directory's word list files into tables with explicit ids."""
    loading.load_word_lists(
        request.spark, *map(request.list_path, _WORD_LIST_OPTIONS), request.output
    )


@_register_command("strict")
def load_matrix(request: Request, **settings) -> None:
    """Load a count or pruned matrix into a typed table."""
    loading.load_matrix(request.read("count_lines"), request.output, **settings)


@_register_command("strict")
def merge_totals(request: Request, **settings) -> None:
    """Sum term totals across the run directories that match a glob pattern."""
    loading.merge_totals(request.read("total_lines"), request.output, **settings)


@_register_command("weights", "strict")
def join_weights(request: Request, **settings) -> None:
    """Join a pruned matrix with saved TF and IDF files to produce a TF-IDF table."""
    weights = request.read("weight_lines", request.arguments.weights)
    loading.apply_saved_weights(
        request.read("pruned_lines"), weights, request.output, **settings
    )


@_register_command("layout")
def validate(request: Request) -> None:
    """Validate saved text and quarantine malformed lines in a table; fail if there are any."""
    layout_name = request.arguments.layout
    inputs = {
        layout_name: (request.read("count_lines"), layouts.LAYOUTS_BY_NAME[layout_name])
    }
    if n_malformed := loading.quarantine_bad_lines(inputs, request.output).count():
        raise BadLinesError(f"{n_malformed} bad lines, saved in {request.output}")


@_register_command()
def export_sorted(request: Request) -> None:
    """Export a matrix as count lines sorted lexicographically by key."""
    exporting.export_sorted(request.matrix(), request.output)


@_register_command()
def export_matrix_market(request: Request) -> None:
    """Export a matrix in Matrix Market format with contiguous indices."""
    exporting.export_matrix_market(request.matrix(), request.output)


@_register_command("stop_words", "min_total")
def build_dictionary(request: Request, **settings) -> None:
    """Build a term dictionary from the recurring words in articles."""
    lines = request.corpus()
    lexicon = request.lexicon()
    exporting.export_term_dictionary(lines, lexicon, request.output, **settings)


@_register_command(*_TERM_LIST_OPTIONS, "matrix", "min_total")
def migrate(request: Request, **settings) -> None:
    """Build a new term dictionary from articles and remap a matrix to its ids."""
    matrix = request.read("matrix_cells", request.arguments.matrix)
    lines = request.corpus()
    migrating.migrate_vocabulary(
        matrix, lines, request.lexicon(), request.output, **settings
    )


@_register_command(*_TERM_LIST_OPTIONS, "k")
def summarise(request: Request, **settings) -> None:
    """Extract each article's most representative lines into a table."""
    output_dir = Output(request.spark, request.output)
    output_dir.write_table(
        summaries.summarise_documents(request.corpus(), request.lexicon(), **settings)
    )


@_register_command("searches", "context")
def find_phrases(request: Request, **settings) -> None:
    """Find exact phrase matches for saved searches in articles and write them to a table."""
    output_dir = Output(request.spark, request.output)
    searches = request.read("saved_searches", request.arguments.searches)
    output_dir.write_table(
        concordance.concordance(request.corpus(), searches, **settings)
    )


@_register_command("batch", "strict", "export")
def merge(request: Request, **settings) -> None:
    """Add a count matrix to the stored matrix at the output path."""
    store = updating.StoredMatrix(request.spark, request.output)
    store.merge(request.read("count_lines"), request.arguments.batch, **settings)
    request.export(store.read)


@_register_command("changes", "export")
def apply_changes(request: Request) -> None:
    """Apply file changes to the stored corpus at the output path, initialized from the input."""
    store = updating.StoredCorpus(request.spark, request.output)
    store.initialize(request.corpus())
    store.apply(request.read("file_changes", request.arguments.changes))
    request.export(store.read)


@_register_command(*_WORD_LIST_OPTIONS, "changes", "export")
def refresh(request: Request) -> None:
    """Apply file changes to the stored matrix at the output path, given the pre-change corpus."""
    lines = request.corpus()
    lexicon = request.lexicon()
    store = updating.StoredMatrix(request.spark, request.output)
    store.count(lines, lexicon)
    store.refresh(
        lines, request.read("file_changes", request.arguments.changes), lexicon
    )
    request.export(store.read)


@_register_command("doc_dictionary", "export")
def extend_dictionary(request: Request) -> None:
    """Add the input's unlisted documents to the stored dictionary at the output path."""
    store = updating.StoredDocDictionary(request.spark, request.output)
    store.initialize(request.word_list("doc_dictionary"))
    store.extend(request.corpus())
    request.export(store.read)


@_register_command("k")
def cluster(request: Request, **settings) -> None:
    """Cluster the documents in a matrix and write the assignments and centroids."""
    modelling.cluster_matrix(request.matrix(), request.output, **settings)


@_register_command("k")
def reduce(request: Request, **settings) -> None:
    """Compute a matrix's latent dimensions and project the documents onto them."""
    modelling.reduce_matrix(request.matrix(), request.output, **settings)


@_register_command("term_dictionary", "k")
def topics(request: Request, **settings) -> None:
    """Learn topics and per-document topic distributions from a matrix."""
    term_dictionary = request.word_list("term_dictionary")
    modelling.learn_topics(
        request.matrix(), term_dictionary, request.output, **settings
    )


@_register_command("doc_dictionary")
def cross_validate(request: Request) -> None:
    """Cross-validate naive Bayes on a matrix; write predictions, confusion matrix and accuracy."""
    labels = request.word_list("doc_dictionary")
    modelling.evaluate_naive_bayes(request.matrix(), labels, request.output)


@_register_command("doc_dictionary")
def suggest_categories(request: Request) -> None:
    """Compute category centroids from a matrix and find the nearest one for each document."""
    labels = request.word_list("doc_dictionary")
    modelling.suggest_categories(request.matrix(), labels, request.output)


@_register_command("doc_dictionary")
def train_classifier(request: Request) -> None:
    """Train a logistic regression model on a matrix and evaluate it on held-out data."""
    labels = request.word_list("doc_dictionary")
    modelling.train_classifier(request.matrix(), labels, request.output)


@_register_command("model")
def classify(request: Request) -> None:
    """Predict category probabilities for a matrix using a saved logistic regression model."""
    model = LogisticModel.load(request.spark, request.arguments.model)
    modelling.classify(request.matrix(), model, request.output)


def _run_streaming_job(request: Request, job: StreamJob, table_name: str) -> None:
    job.start(request.stream(table_name), request.arguments.interval).awaitTermination()
    request.export(job.current)


@_register_command(*_STREAM_OPTIONS)
def stream_ingest(request: Request) -> None:
    """Ingest a stream of article lines into a deduplicated corpus table."""
    _run_streaming_job(
        request, articles.CorpusIngest(request.spark, request.output), "article_lines"
    )


@_register_command(*_WORD_LIST_OPTIONS, *_STREAM_OPTIONS)
def stream_count(request: Request) -> None:
    """Maintain a count matrix from a stream of article lines."""
    job = articles.MatrixStream(request.spark, request.output, request.lexicon())
    _run_streaming_job(request, job, "article_lines")


@_register_command("min_total", *_STREAM_OPTIONS)
def stream_prune(request: Request, **settings) -> None:
    """Emit streamed matrix cells once their term reaches the minimum total frequency."""
    job = matrices.PruningStream(request.spark, request.output, **settings)
    _run_streaming_job(request, job, "matrix_cells")


@_register_command("k", "text", *_STREAM_OPTIONS)
def stream_top(request: Request, **settings) -> None:
    """Track the most frequent terms in a stream of matrix lines."""
    job = matrices.TopTermsStream(request.spark, request.output, **settings)
    _run_streaming_job(request, job, "count_lines")


@_register_command(*_TERM_LIST_OPTIONS, *_STREAM_OPTIONS)
def stream_idf(request: Request) -> None:
    """Maintain document frequencies from a stream of article lines."""
    job = articles.DocumentFrequencyStream(
        request.spark, request.output, request.lexicon()
    )
    _run_streaming_job(request, job, "article_lines")


@_register_command(*_TERM_LIST_OPTIONS, *_STREAM_OPTIONS)
def stream_windows(request: Request) -> None:
    """Count terms over one-week sliding windows in a stream of article lines."""
    job = articles.WindowedCountsStream(
        request.spark, request.output, request.lexicon()
    )
    _run_streaming_job(request, job, "article_lines")


@_register_command(*_TERM_LIST_OPTIONS, "searches", *_STREAM_OPTIONS)
def stream_alerts(request: Request) -> None:
    """Generate alerts for saved searches from a stream of article lines."""
    searches = request.read("saved_searches", request.arguments.searches)
    job = articles.SearchAlertStream(
        request.spark, request.output, request.lexicon(), searches
    )
    _run_streaming_job(request, job, "article_lines")


@_register_command(*_TERM_LIST_OPTIONS, *_STREAM_OPTIONS)
def stream_totals(request: Request) -> None:
    """Maintain term totals from a stream of file changes."""
    job = files.ChangedTotalsStream(request.spark, request.output, request.lexicon())
    _run_streaming_job(request, job, "file_changes")


@_register_command("name")
def query(request: Request) -> None:
    """Run a predefined query on a directory of archive tables and write the result as a table."""
    output_dir = Output(request.spark, request.output)
    query_name = request.arguments.name
    output_dir.write_table(
        catalog.all_queries()[query_name](request.spark, request.arguments.input)
    )
