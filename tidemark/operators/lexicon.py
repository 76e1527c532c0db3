"""Lexicon sentiment: polarity and subjectivity, and valence scores, as Spark jobs.

Both methods share one token table. Each post's text is split and cleaned
inside its own row with higher-order functions, each token carries the one to
three tokens before it, and only then are rows exploded, so no window or sort
over tokens is needed. Lexicon and modifier lookups are broadcast joins whose
small side has a checked row count; a post's token rows stay in the task that
exploded them, so the per-post aggregation is reduced map-side.

Polarity and subjectivity follow the averaging method of De Smedt and
Daelemans (Pattern for Python, JMLR 2012); valence scores follow the rules of
Hutto and Gilbert (VADER, ICWSM 2014). Lexicon and modifier weights are inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import WHITESPACE

# Java regex character class of Unicode white space.
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"
# Leading or trailing punctuation other than the apostrophe.
_EDGE_PUNCT = r"^[^\P{P}']+|[^\P{P}']+$"

MAX_BROADCAST_ROWS = 1_000_000

# Published VADER constants: capital emphasis, decay of degree words at
# distance two and three, weight before a contrast word, exclamation and
# question-mark emphasis, and the normalisation constant alpha.
CAPS_BOOST = 0.733
DEGREE_DECAY = (1.0, 0.95, 0.9)
BEFORE_CONTRAST = 0.5
EXCLAMATION_WEIGHT, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_WEIGHT, MAX_QUESTIONS, MANY_QUESTIONS = 0.18, 3, 0.96
ALPHA = 15.0
# Sums closer to zero than this are treated as zero.
TIE = 1e-9


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``max_rows``.

    Larger tables are returned unmarked, so the planner joins them by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def strip_punct(c: Column) -> Column:
    """Remove leading and trailing Unicode punctuation except apostrophes."""
    return F.regexp_replace(c, _EDGE_PUNCT, "")


def edge_tokens(lexicon: DataFrame) -> list[str]:
    """Lexicon tokens that punctuation stripping would alter (emoticons such as ':)').

    A piece equal to one of these is kept whole.
    """
    edge = lexicon.where(strip_punct(F.col("token")) != F.col("token")).select("token")
    return sorted(r["token"] for r in edge.collect())


def _clean_piece(piece: Column, edges: list[str]) -> Column:
    if not edges:
        return strip_punct(piece)
    keep = F.array_contains(F.array(*[F.lit(t) for t in edges]), F.lower(piece))
    return F.when(keep, piece).otherwise(strip_punct(piece))


def tokens(
    posts: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    lookback: int = 3,
    carry: dict | None = None,
    keep=(),
) -> DataFrame:
    """One row per token: id, pos, tok (lower case), raw (as written), prev1..prevN.

    The text is split on Unicode white space; each piece loses its edge
    punctuation (apostrophes kept) unless the piece itself is a lexicon token;
    empty pieces are dropped. ``prevK`` is the lower-case token K places before.
    ``carry`` maps names to functions of (raw tokens, lower-case tokens, text)
    giving per-post columns, computed once per post and repeated on its rows;
    ``keep`` names columns of ``posts`` carried the same way.
    A post without tokens yields one row with null token fields.
    """
    edges = edge_tokens(lexicon)
    pieces = F.split(F.col(text_col), _WS_CLASS)
    cleaned = F.filter(F.transform(pieces, lambda p: _clean_piece(p, edges)), lambda t: t != "")
    staged = posts.select("id", *keep, F.col(text_col).alias("_text"), cleaned.alias("_raw")).select(
        "id", *keep, "_text", "_raw", F.transform("_raw", lambda t: F.lower(t)).alias("_low")
    )
    raw, low, text = F.col("_raw"), F.col("_low"), F.col("_text")
    names = list(carry or {})
    # Per-post columns are computed here, once per post. In a select that also
    # holds a generator Spark evaluates the other expressions after the explode,
    # once per token, and would carry the whole arrays onto every token row.
    per_post = staged.select("id", *keep, "_low", "_raw", *[carry[n](raw, low, text).alias(n) for n in names])

    def cell(t, i):
        fields = [i.alias("pos"), F.get(low, i).alias("tok"), t.alias("raw")]
        fields += [F.get(low, i - k).alias(f"prev{k}") for k in range(1, lookback + 1)]
        return F.struct(*fields)

    return per_post.select("id", *keep, *names, F.inline_outer(F.transform("_raw", cell)))


def contrast_words(modifiers: DataFrame) -> list[tuple[str, float]]:
    """Contrast words and their weights."""
    rows = modifiers.where(F.col("kind") == "contrast").select("token", "weight").collect()
    return sorted((r["token"], float(r["weight"])) for r in rows)


def _join_modifier(toks: DataFrame, mods: DataFrame, kind: str, on: str, prefix: str) -> DataFrame:
    """Attach ``<prefix>_w``, the weight of ``on`` when it is a modifier of ``kind``."""
    side = mods.where(F.col("kind") == kind).select(
        F.col("token").alias(f"{prefix}_tok"), F.col("weight").alias(f"{prefix}_w")
    )
    return toks.join(side, toks[on] == side[f"{prefix}_tok"], "left").drop(f"{prefix}_tok")


def polarity_subjectivity(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Lexicon polarity and subjectivity per post: id, tb_polarity, tb_subjectivity.

    Each matched token gives its (polarity, subjectivity). A degree word of
    weight w just before it multiplies both by 1 + w; a negator of weight n
    before that degree word (or just before the match when there is none)
    multiplies polarity by n. Polarity is the mean over matches clamped to
    [-1, 1], subjectivity the mean clamped to [0, 1]; no match gives 0 and 0.
    """
    lex = checked_broadcast(lexicon.select("token", "polarity", "subjectivity"))
    mods = checked_broadcast(modifiers.select("token", "kind", "weight"))
    toks = tokens(posts, lexicon, lookback=2)
    matched = toks.join(lex, toks["tok"] == lex["token"], "left")
    matched = _join_modifier(matched, mods, "degree", "prev1", "deg")
    matched = _join_modifier(matched, mods, "negator", "prev1", "neg1")
    matched = _join_modifier(matched, mods, "negator", "prev2", "neg2")
    boost = F.coalesce(F.lit(1.0) + F.col("deg_w"), F.lit(1.0))
    negation = F.coalesce(F.when(F.col("deg_w").isNotNull(), F.col("neg2_w")).otherwise(F.col("neg1_w")), F.lit(1.0))
    scored = matched.select(
        "id",
        (F.col("polarity") * boost * negation).alias("p"),
        (F.col("subjectivity") * boost).alias("s"),
    )
    per_post = scored.groupBy("id").agg(F.avg("p").alias("p"), F.avg("s").alias("s"))
    return per_post.select(
        "id",
        _clamp(F.coalesce(F.col("p"), F.lit(0.0)), -1.0, 1.0).alias("tb_polarity"),
        _clamp(F.coalesce(F.col("s"), F.lit(0.0)), 0.0, 1.0).alias("tb_subjectivity"),
    )


def _clamp(c: Column, lo: float, hi: float) -> Column:
    """``c`` limited to [lo, hi]; null stays null (greatest and least skip nulls)."""
    return F.when(c.isNull(), c).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _first_contrast(words: list[tuple[str, float]]):
    """Per post: (position, weight) of the earliest contrast word, null when there is none."""

    def fn(raw, low, text):
        if not words:
            return F.lit(None).cast("struct<pos:int,weight:double>")
        hits = F.array(
            *[
                F.struct((F.array_position(low, F.lit(w)) - 1).cast("int").alias("pos"), F.lit(wt).alias("weight"))
                for w, wt in words
            ]
        )
        return F.array_min(F.filter(hits, lambda h: h["pos"] >= 0))

    return fn


def _emphasis(raw, low, text):
    """Punctuation emphasis: exclamation marks (capped) and runs of question marks."""
    n_q = _count_char(text, "?")
    excl = F.least(_count_char(text, "!"), F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_WEIGHT
    quest = F.when(n_q > MAX_QUESTIONS, F.lit(MANY_QUESTIONS)).when(n_q > 1, n_q * QUESTION_WEIGHT).otherwise(0.0)
    return excl + quest


def _is_cased(t):
    return t != F.lower(t)


def _valence_carry(modifiers: DataFrame) -> dict:
    return {
        "n_caps": lambda raw, low, text: F.size(F.filter(raw, lambda t: _is_cased(t) & (t == F.upper(t)))),
        "n_cased": lambda raw, low, text: F.size(F.filter(raw, _is_cased)),
        "contrast": _first_contrast(contrast_words(modifiers)),
        "em": _emphasis,
    }


def _with_lookups(toks: DataFrame, lex: DataFrame, mods: DataFrame, lookback: int) -> DataFrame:
    t = toks.join(lex, toks["tok"] == lex["token"], "left").drop("token")
    for k in range(1, lookback + 1):
        t = _join_modifier(t, mods, "degree", f"prev{k}", f"deg{k}")
        t = _join_modifier(t, mods, "negator", f"prev{k}", f"neg{k}")
    return t


def _token_valence() -> Column:
    """Adjusted valence of one token row (needs the valence lookups and per-post columns)."""
    is_caps = _is_cased(F.col("raw")) & (F.col("raw") == F.upper("raw"))
    mixed = (F.col("n_caps") > 0) & (F.col("n_caps") < F.col("n_cased"))
    v0 = F.coalesce(F.col("valence"), F.lit(0.0))
    sign = F.signum(v0)
    v = v0 + F.when(is_caps & mixed, sign * CAPS_BOOST).otherwise(0.0)
    for k, decay in zip((1, 2, 3), DEGREE_DECAY):
        v = v + F.coalesce(F.col(f"deg{k}_w") * sign * F.lit(decay), F.lit(0.0))
    for k in (1, 2, 3):
        v = v * F.coalesce(F.col(f"neg{k}_w"), F.lit(1.0))
    cpos, cw = F.col("contrast.pos"), F.col("contrast.weight")
    weight = (
        F.when(F.col("contrast").isNull(), F.lit(1.0))
        .when(F.col("pos") < cpos, F.lit(BEFORE_CONTRAST))
        .when(F.col("pos") > cpos, cw)
        .otherwise(F.lit(1.0))
    )
    return F.when(v0 == 0, F.lit(0.0)).otherwise(v * weight)


def _valence_aggs(v: str = "v") -> list:
    return [
        F.sum(v).alias("_s"),
        F.sum(F.when(F.col(v) > 0, F.col(v) + 1)).alias("_ps"),
        F.sum(F.when(F.col(v) < 0, F.col(v) - 1)).alias("_ns"),
        F.count(F.when(F.col("tok").isNotNull() & (F.col(v) == 0), 1)).alias("_nu"),
        F.first("em").alias("_em"),
    ]


def _valence_columns(alpha: float) -> list:
    """Final valence columns from the per-post sums ``_s``, ``_ps``, ``_ns``, ``_nu``, ``_em``.

    Valences that cancel leave float noise of either sign; sums and margins
    within TIE of zero count as exact ties, so the result does not depend on
    the order in which Spark adds them up.
    """
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    s0, ps0, ns0, nu, em = z("_s"), z("_ps"), z("_ns"), F.col("_nu").cast("double"), F.col("_em")
    s = F.when(s0 > TIE, s0 + em).when(s0 < -TIE, s0 - em).otherwise(0.0)
    compound = _clamp(s / F.sqrt(s * s + F.lit(alpha)), -1.0, 1.0)
    margin = ps0 - F.abs(ns0)
    ps = F.when(margin > TIE, ps0 + em).otherwise(ps0)
    ns = F.when(margin < -TIE, ns0 - em).otherwise(ns0)
    total = ps + F.abs(ns) + nu

    def share(x):
        return F.when(total > 0, F.round(F.abs(x) / total, 3)).otherwise(F.lit(0.0))

    return [
        share(ps).alias("vader_pos"),
        share(ns).alias("vader_neg"),
        share(nu).alias("vader_neu"),
        F.round(compound, 4).alias("vader_compound"),
    ]


def valence_scores(
    posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Valence shares and compound valence per post.

    Columns: id, vader_pos, vader_neg, vader_neu (shares of positive, negative
    and neutral mass, three decimals) and vader_compound (normalised sum in
    [-1, 1], four decimals). Token valence comes from the lexicon (0 when
    unmatched) and is adjusted by: capitals (an all-caps word in mixed-case
    text), degree words up to three tokens before (with decay), negators up to
    three tokens before, a contrast word (valence before the first one is
    damped, after it weighted by the contrast weight), and exclamation and
    question marks. Text with no sentiment gives neu = 1 and zeros elsewhere;
    text without tokens gives all zeros.

    Everything a token needs from its post (case mix, first contrast word,
    punctuation emphasis) is computed inside the post's row before the
    explode, so the job is one pass: explode, broadcast lookups, and one
    aggregation per post that is reduced map-side.
    """
    lex = checked_broadcast(lexicon.select("token", "valence"))
    mods = checked_broadcast(modifiers.select("token", "kind", "weight"))
    toks = tokens(posts.select("id", "text"), lexicon, lookback=3, carry=_valence_carry(modifiers))
    scored = _with_lookups(toks, lex, mods, 3).select("id", "tok", "em", _token_valence().alias("v"))
    sums = scored.groupBy("id").agg(*_valence_aggs())
    return sums.select("id", *_valence_columns(alpha))


def lexicon_scores(
    posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame, keep=(), alpha: float = ALPHA
) -> DataFrame:
    """Both lexicon methods in one pass: id, ``keep`` columns, tb_polarity,
    tb_subjectivity and the four valence columns.

    The post rows are tokenised and exploded once; each token is looked up
    once in the lexicon and the modifiers, and one aggregation per post yields
    the results of :func:`polarity_subjectivity` and :func:`valence_scores`.
    ``keep`` columns (such as a classifier score already on the post rows) ride
    along with the tokens, so no join is needed to put the scores together.
    """
    lex = checked_broadcast(lexicon.select("token", "valence", "polarity", "subjectivity"))
    mods = checked_broadcast(modifiers.select("token", "kind", "weight"))
    toks = tokens(posts, lexicon, lookback=3, carry=_valence_carry(modifiers), keep=keep)
    t = _with_lookups(toks, lex, mods, 3)
    boost = F.coalesce(F.lit(1.0) + F.col("deg1_w"), F.lit(1.0))
    negation = F.coalesce(F.when(F.col("deg1_w").isNotNull(), F.col("neg2_w")).otherwise(F.col("neg1_w")), F.lit(1.0))
    scored = t.select(
        "id", *keep, "tok", "em",
        _token_valence().alias("v"),
        (F.col("polarity") * boost * negation).alias("p"),
        (F.col("subjectivity") * boost).alias("sj"),
    )
    sums = scored.groupBy("id").agg(
        *[F.first(c).alias(c) for c in keep],
        F.avg("p").alias("_p"),
        F.avg("sj").alias("_sj"),
        *_valence_aggs(),
    )
    return sums.select(
        "id",
        *keep,
        _clamp(F.coalesce(F.col("_p"), F.lit(0.0)), -1.0, 1.0).alias("tb_polarity"),
        _clamp(F.coalesce(F.col("_sj"), F.lit(0.0)), 0.0, 1.0).alias("tb_subjectivity"),
        *_valence_columns(alpha),
    )
