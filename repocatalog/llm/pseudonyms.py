"""Format-preserving PII pseudonymization in pure Spark SQL, without a shuffle.

Each value that passes format validation is encoded as mixed-radix digits, permuted by a keyed
Feistel network, and rendered in its original format with valid check digits. The mapping is
deterministic across documents, and distinct values get distinct pseudonyms.

This is pseudonymization, not anonymization: anyone with the key can reverse it, and the key's
digest appears in the query plan. As with any permutation, a value may map to itself by chance.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocatalog.functions.sql import Sql, extract, let, matches, quote, struct
from repocatalog.llm.personal_formats import PII_FORMATS, PiiFormat
from repocatalog.operators.balance import spread

FEISTEL_ROUNDS = 10

_EMPTY_KINDS = "CAST(array() AS array<string>)"
# If a third of all values share an invariant, about 1 in 10^22 cycle walks exceeds this limit.
_MAX_CYCLE_WALK_STEPS = 128


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII in `text` with pseudonyms and add the counts `n_replaced` and `n_<kind>`.

    All other text is unchanged, including numbers that fail validation. Invalid numbers cannot mask
    valid ones, because matching is attempted at every digit group. If valid matches overlap, the
    first is replaced. Null and empty texts are returned as is with zero counts, and long texts are
    scanned in full. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output. Other columns pass through unless their name collides with a count column.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    count_exprs = {"n_replaced": "size(result.kinds)"} | {
        f"n_{fmt.kind}": f"size(filter(result.kinds, kind -> kind = {quote(fmt.kind)}))"
        for fmt in formats
    }
    # A generator is evaluated once, no matter how many columns or downstream filters use its result.
    pseudonymized_df = spread(docs).selectExpr(
        "struct(*) AS doc",
        f"explode(array({_pseudonymize_text('text', key_digest, formats)})) AS result",
    )
    input_cols = {
        name: F.col("doc")[name]
        for name in docs.columns
        if name.lower() not in count_exprs
    }
    updated_cols = {
        name: F.expr(expr)
        for name, expr in {"text": "result.text", **count_exprs}.items()
    }
    return pseudonymized_df.select(
        *(col.alias(name) for name, col in (input_cols | updated_cols).items())
    )


def feistel_permute(digits: Sql, radices: Sql, key: str) -> Sql:
    """Build a keyed permutation over arrays whose digit i is less than `radices[i]`.

    Even and odd positions form the two Feistel halves. Each round derives offsets from the key and
    one half using SHA-256, then adds them to the other half modulo its radices.
    """
    other_half = "filter(state, (digit, i) -> i % 2 != turn % 2)"
    round_hash = f"sha2(concat_ws(' ', {quote(key)}, turn, string({radices}), string({other_half})), 256)"
    offset = "bigint(conv(left(sha2(concat(pad, i), 256), 12), 16, 10))"
    next_digit = f"if(i % 2 = turn % 2, int((digit + {offset}) % {radices}[i]), digit)"
    next_state = let("pad", round_hash, f"transform(state, (digit, i) -> {next_digit})")
    return f"aggregate(sequence(1, {FEISTEL_ROUNDS}), {digits}, (state, turn) -> {next_state})"


def _pseudonymize_text(text: Sql, key: str, formats: Sequence[PiiFormat]) -> Sql:
    """Build a struct of the pseudonymized `text` and the `kinds` of the replaced values."""
    # Split the text at the start of every candidate, even inside a number, but not inside a long word.
    candidate_pattern = _build_candidate_pattern(formats)
    head = f"(?:{_build_candidate_pattern([fmt for fmt in formats if not fmt.is_number]) or '(?!)'}|.)"
    padded = f"concat(' ', {text})"
    segments = f"regexp_extract_all({padded}, {quote(rf'(?s){head}.*?(?={candidate_pattern}|\z)')}, 0)"
    candidates = f"regexp_extract_all({padded}, {quote(rf'(?s)(?=(\A|{candidate_pattern})){head}')}, 1)"

    branches = " ".join(_build_case_branch("found", key, fmt) for fmt in formats)
    annotated = struct(
        piece="piece", length="length(found)", new=f"CASE {branches} END"
    )
    replaced = _splice_replacements(
        f"zip_with({segments}, {candidates}, (piece, found) -> {annotated})"
    )
    unchanged = struct(text=text, kinds=_EMPTY_KINDS)
    # Most texts do not match the prefilter and can skip the full search.
    prefilter_pattern = "|".join(dict.fromkeys(fmt.telltale for fmt in formats))
    return f"if({matches(text, prefilter_pattern)}, {replaced}, {unchanged})"


def _splice_replacements(segments: Sql) -> Sql:
    """Concatenate segments, replacing a leading match of `length` characters where `new` is set.

    `covered` counts the upcoming characters that belong to the last replaced value. The n segments
    are concatenated in chunks of about sqrt(n), so no text is copied more than about sqrt(n) times.
    """
    is_replaced = "done.covered = 0 AND next.new IS NOT NULL"
    skip_chars = f"if({is_replaced}, next.length, done.covered)"
    appended = (
        f"if({is_replaced}, next.new.text, ''), substr(next.piece, {skip_chars} + 1)"
    )
    merge_segment = struct(
        text=f"concat(done.text, {appended})",
        kinds=f"if({is_replaced}, array_append(done.kinds, next.new.kind), done.kinds)",
        covered=f"greatest({skip_chars} - length(next.piece), 0)",
    )

    def init_state(skip_chars: Sql) -> Sql:
        return struct(text="''", kinds=_EMPTY_KINDS, covered=skip_chars)

    chunk_size = "int(sqrt(size(judged))) + 16"
    chunk_args = f"slice(judged, first, {chunk_size}), {init_state('whole.covered')}"
    merge_chunk = let(
        "run",
        f"aggregate({chunk_args}, (done, next) -> {merge_segment})",
        "struct(whole.text || run.text AS text, whole.kinds || run.kinds AS kinds, run.covered)",
    )
    unpadded = struct(text="substr(whole.text, 2)", kinds="whole.kinds")
    chunk_starts = f"sequence(1, size(judged), {chunk_size})"
    merge_and_finish = f"(whole, first) -> {merge_chunk}, whole -> {unpadded}"
    return let(
        "judged",
        segments,
        f"aggregate({chunk_starts}, {init_state('0')}, {merge_and_finish})",
    )


def _build_candidate_pattern(formats: Sequence[PiiFormat]) -> str:
    """Combine all formats into one regex, grouped so that shared boundaries are checked once."""
    by_boundary: dict[tuple[str, str], list[str]] = {}
    for fmt in formats:
        by_boundary.setdefault(fmt.edges, []).append(fmt.shape)
    groups = (
        f"{left}(?:{'|'.join(patterns)}){right}"
        for (left, right), patterns in by_boundary.items()
    )
    return "|".join(groups)


def _build_case_branch(candidate: Sql, key: str, fmt: PiiFormat) -> Sql:
    """Build the CASE branch that replaces a candidate if it is valid for the given format."""
    anchored_pattern = rf"\A{fmt.shape}\z"
    prefix, value, suffix = (
        extract(candidate, anchored_pattern, group) for group in (1, 2, 3)
    )
    permuted = let("radices", fmt.radices, _cycle_walk(fmt, f"{key} {fmt.kind}"))
    pseudonym = let("value", value, let("permuted", permuted, fmt.written))
    is_valid = f"if({matches(candidate, anchored_pattern)}, {let('value', value, fmt.is_valid)}, false)"
    replacement = struct(
        kind=quote(fmt.kind), text=f"concat({prefix}, {pseudonym}, {suffix})"
    )
    return f"WHEN {is_valid} THEN {replacement}"


def _cycle_walk(fmt: PiiFormat, key: str) -> Sql:
    """Apply cycle walking: permute a value's digits until the invariant matches the original's."""
    initial = feistel_permute(fmt.digits, "radices", key)
    if not fmt.invariant:
        return initial
    step = f"if(({fmt.invariant}) = own, permuted, {feistel_permute('permuted', 'radices', key)})"
    walk = f"aggregate(sequence(1, {_MAX_CYCLE_WALK_STEPS}), {initial}, (permuted, n_steps) -> {step})"
    return let("own", let("permuted", fmt.digits, fmt.invariant), walk)
