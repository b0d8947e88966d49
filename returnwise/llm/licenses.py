"""License statements in texts: ordered signature rules, gated by keywords, with contained findings suppressed."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases whose every place is counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: License label, words that every form of its title has, and its title as a pattern over lower-case words.
TITLES = """
apache-1.1      | apache                       | apache( software)? licen[cs]e( version)? 1 1
apache-2.0      | apache                       | apache( software)?( licen[cs]e)?( version| v)? ?2( 0)?
apache          | apache                       | apache( software)? licen[cs]e
mit             | mit licen                    | (x11 )?mit licen[cs]e
mit             | expat licen                  | expat licen[cs]e
mit-0           | mit no attribution           | mit no attribution( licen[cs]e)?
mit-0           | mit 0                        | mit 0( licen[cs]e)?
bsd-2-clause    | bsd                          | (simplified bsd|freebsd|bsd 2 clause|2 clause bsd)( licen[cs]e)?
bsd-3-clause    | bsd                          | (new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)( licen[cs]e)?
bsd-4-clause    | bsd                          | (original bsd|bsd 4 clause|4 clause bsd)( licen[cs]e)?
bsd-0-clause    | bsd                          | (0bsd|zero clause bsd|bsd zero clause)( licen[cs]e)?
bsd             | bsd                          | bsd( style)? licen[cs]e
gpl-1.0         | general public licen         | (gnu )?general public licen[cs]e( version| v)? 1( 0)?
gpl-2.0         | general public licen         | (gnu )?general public licen[cs]e( version| v)? 2( 0)?
gpl-3.0         | general public licen         | (gnu )?general public licen[cs]e( version| v)? 3( 0)?
gpl-2.0         | gpl                          | (gnu )?gpl( version)? ?v?2( 0)?
gpl-3.0         | gpl                          | (gnu )?gpl( version)? ?v?3( 0)?
gpl             | gpl                          | gnu gpl( licen[cs]e)?
lgpl-2.1        | lesser general               | (gnu )?lesser general public licen[cs]e( version| v)? 2 1
lgpl-3.0        | lesser general               | (gnu )?lesser general public licen[cs]e( version| v)? 3( 0)?
lgpl            | lesser general               | (gnu )?lesser general public licen[cs]e
lgpl-2.0        | library general              | (gnu )?library general public licen[cs]e( version 2( 0)?)?
lgpl            | lgpl                         | (gnu )?lgpl( version)? ?(v?2 1|v?3|v?2)?
agpl-3.0        | affero                       | (gnu )?affero general public licen[cs]e( version| v)?( 3( 0)?)?
agpl-3.0        | agpl                         | (gnu )?agpl( version)? ?(v?3( 0)?)?
gfdl            | documentation licen          | (gnu )?free documentation licen[cs]e( version 1 [123])?
mpl-1.1         | mozilla public               | mozilla public licen[cs]e( version| v)? 1 1
mpl-2.0         | mozilla public               | mozilla public licen[cs]e( version| v)? 2( 0)?
mpl             | mozilla public               | mozilla public licen[cs]e
epl-1.0         | eclipse                      | eclipse public licen[cs]e( version| v)? 1( 0)?
epl-2.0         | eclipse                      | eclipse public licen[cs]e( version| v)? 2( 0)?
edl-1.0         | eclipse                      | eclipse distribution licen[cs]e( version| v)?( 1( 0)?)?
cddl-1.0        | development and distribution | common development and distribution licen[cs]e( version 1( 0)?)?
cpl-1.0         | common public                | common public licen[cs]e( version 1( 0)?)?
cpal-1.0        | public attribution           | common public attribution licen[cs]e( version 1( 0)?)?
eupl-1.2        | european union               | european union public licen[cs]e( version| v)?( 1 [012])?
osl-3.0         | open software                | open software licen[cs]e( version| v)?( [123] [01])?
afl-3.0         | academic free                | academic free licen[cs]e( version| v)?( [123] [012])?
artistic-1.0    | artistic licen               | artistic licen[cs]e( version)? 1( 0)?
artistic-2.0    | artistic licen               | artistic licen[cs]e( version)? 2( 0)?
artistic        | artistic licen               | (perl )?artistic licen[cs]e
isc             | isc licen                    | isc licen[cs]e
zlib            | zlib                         | zlib( libpng)? licen[cs]e
libpng          | libpng                       | libpng licen[cs]e( version 2)?
bsl-1.0         | boost software               | boost software licen[cs]e( version| v)?( 1( 0)?)?
busl-1.1        | business source              | business source licen[cs]e( version| v)?( 1 1)?
sspl-1.0        | server side                  | server side public licen[cs]e( version| v)?( 1( 0)?)?
elastic-2.0     | elastic licen                | elastic licen[cs]e( version| v)?( 2( 0)?)?
unlicense       | unlicense                    | the unlicense
wtfpl           | fuck                         | do what the fuck you want to public licen[cs]e( version 2)?
cc0-1.0         | cc0                          | cc0( 1 0)?( universal)?( public domain dedication)?
cc-by-nc-nd     | cc by nc nd                  | cc by nc nd( [1234] [05])?
cc-by-nc-nd     | commons by nc nd             | creative commons by nc nd( [1234] [05])?
cc-by-nc-sa     | cc by nc sa                  | cc by nc sa( [1234] [05])?
cc-by-nc-sa     | commons by nc sa             | creative commons by nc sa( [1234] [05])?
cc-by-nc        | cc by nc                     | cc by nc( [1234] [05])?
cc-by-nc        | commons by nc                | creative commons by nc( [1234] [05])?
cc-by-nd        | cc by nd                     | cc by nd( [1234] [05])?
cc-by-nd        | commons by nd                | creative commons by nd( [1234] [05])?
cc-by-sa        | cc by sa                     | cc by sa( [1234] [05])?
cc-by-sa        | commons by sa                | creative commons by sa( [1234] [05])?
cc-by           | cc by                        | cc by( [1234] [05])?
cc-by           | commons by                   | creative commons by( [1234] [05])?
cc-by-nc-nd     | noderivs                     | (creative commons )?attribution non ?commercial noderivs( [1234] [05])?( international)?
cc-by-nc-nd     | noderivatives                | (creative commons )?attribution non ?commercial noderivatives( [1234] [05])?( international)?
cc-by-nc-sa     | sharealike                   | (creative commons )?attribution non ?commercial sharealike( [1234] [05])?( international)?
cc-by-sa        | sharealike                   | (creative commons )?attribution sharealike( [1234] [05])?( international)?
cc-by-nc        | commons attribution          | creative commons attribution non ?commercial( [1234] [05])?( international)?
cc-by           | commons attribution          | creative commons attribution( [1234] [05])?( international)?
odbl-1.0        | database licen               | (open data commons )?open database licen[cs]e( version| v)?( 1( 0)?)?
odc-by-1.0      | commons attribution          | open data commons attribution licen[cs]e( version| v)?( 1( 0)?)?
pddl-1.0        | domain dedication            | (open data commons )?public domain dedication and licen[cs]e
ogl-uk-3.0      | open government              | open government licen[cs]e( version| v)?( [123]( 0)?)?
cdla-permissive | agreement permissive         | community data licen[cs]e agreement permissive( version)?( [12]( 0)?)?
cdla-sharing    | agreement sharing            | community data licen[cs]e agreement sharing( version)?( 1( 0)?)?
ofl-1.1         | font licen                   | (sil )?open font licen[cs]e( version| v)?( 1 [01])?
psf-2.0         | python software              | python software foundation licen[cs]e( version| v)?( 2)?
php-3.01        | php licen                    | php licen[cs]e( version| v)?( 3 01| 3 0)?
ruby            | ruby licen                   | ruby licen[cs]e
openssl         | openssl                      | openssl licen[cs]e
ms-pl           | microsoft                    | microsoft public licen[cs]e
ms-rl           | microsoft                    | microsoft reciprocal licen[cs]e
qpl-1.0         | q public                     | q public licen[cs]e( version| v)?( 1( 0)?)?
ecl-2.0         | educational community        | educational community licen[cs]e( version| v)?( [12]( 0)?)?
ncsa            | illinois                     | university of illinois ncsa open source licen[cs]e
upl-1.0         | universal permissive         | universal permissive licen[cs]e( version| v)?( 1( 0)?)?
vim             | vim licen                    | vim licen[cs]e
openrail        | rail                         | (bigscience |creativeml )?open ?rail( [ms])? licen[cs]e
"""

#: Ways to put a text under a license, and what each finding is worth: a notice outranks a bare title.
NOTICE = ("(licen[cs]ed|released|distributed|available|provided|published|redistributed|offered|covered)"
          "( by| under)( the)?( terms of( the)?)? ")
TAG = "spdx licen[cs]e identifier "
OTHER = {"public-domain": ("domain", "(released |dedicated |placed )?(in|into|to) the public domain"),
         "copyright": ("copyright", "copyright( c)? (19|20)[0-9][0-9]"),
         "proprietary": ("proprietary", "proprietary and confidential"),
         "no-copying": ("permission", "(without|without the) (prior )?(written )?permission")}
WORTH = {1: 0.5, 2: 0.8, 3: 1.0}


def signature_rules() -> list[tuple[str, str, str, int]]:
    """(label, keyword, pattern, priority), in the order that settles ties; the counted phrases come first."""
    titles = [[part.strip() for part in line.split("|", 2)] for line in TITLES.strip().splitlines()]
    return ([(label, phrase, phrase, 1) for phrase, label in PHRASES.items()]
            + [(label, "spdx", TAG + label.replace("-", " ").replace(".", " "), 3) for label in dict.fromkeys(t[0] for t in titles)]
            + [(label, word, NOTICE + title, 3) for label, word, title in titles]
            + [(label, word, title, 2) for label, word, title in titles]
            + [(label, word, pattern, 1) for label, (word, pattern) in OTHER.items()])


def _spaces(x: Column) -> Column:
    return F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))


def _places(rule: Column) -> Column:
    """First and last word of each finding of a rule, from the words in and between its findings."""
    step = lambda state, x: F.struct(
        (state["at"] + x["gap"] + x["width"]).alias("at"),
        F.concat(state["out"], F.array(F.struct(
            (state["at"] + x["gap"]).alias("start"), (-(state["at"] + x["gap"] + x["width"])).alias("minus_end"),
            (-rule["priority"]).alias("minus_priority"), rule["number"].alias("number"), rule["label"].alias("label")))).alias("out"))
    start = F.struct(F.lit(-1).alias("at"), F.expr(
        "cast(array() as array<struct<start:int,minus_end:int,minus_priority:int,number:int,label:string>>)").alias("out"))
    return F.aggregate(rule["steps"], start, step, lambda state: state["out"])


def _uncovered(found: Column) -> Column:
    """Findings, in order of their start, that lie in no earlier one of the same or a higher priority."""
    def step(state: Column, x: Column) -> Column:
        end, level = -x["minus_end"], -x["minus_priority"]
        reach = F.when(level == 3, state["r3"]).when(level == 2, state["r2"]).otherwise(state["r1"])
        far = lambda k: F.when(level >= k, F.greatest(state[f"r{k}"], end)).otherwise(state[f"r{k}"]).alias(f"r{k}")
        return F.struct(far(1), far(2), far(3), F.when(reach >= end, state["out"]).otherwise(F.concat(state["out"], F.array(x))).alias("out"))

    start = F.struct(*[F.lit(-1).alias(f"r{k}") for k in (1, 2, 3)], F.filter(found, lambda x: F.lit(False)).alias("out"))
    return F.aggregate(found, start, step, lambda state: state["out"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` plus n_words, ``places`` (findings of the counted phrases) and ``licenses`` (findings left).

    A finding has label, start and minus_end (its first and its negated last word, from 0), minus_priority and
    the number of its rule.  Words are runs of letters, digits and non-ASCII characters, lower-cased.  A finding
    inside another one of the same or a higher priority is dropped from ``licenses``; of two findings of the same
    words the earlier rule wins.  Null and empty texts have no words and no findings.  Existing columns of the
    names n_words, places and licenses are replaced, others stay.
    """
    by_word = defaultdict(list)
    for i, (label, word, pattern, priority) in enumerate(signature_rules()):
        by_word[word].append(F.struct(F.lit(label).alias("label"), F.lit(f"(?<= ){pattern}(?= )").alias("pattern"),
                                      F.lit(priority).alias("priority"), F.lit(i).alias("number")))
    groups = F.array(*[F.struct(F.lit(word).alias("word"), F.array(*rules).alias("rules")) for word, rules in by_word.items()])
    # lower() also maps a few non-ASCII letters, to letters again: words begin and end at the same places.
    words = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    docs = docs.withColumn("_words", F.concat(F.lit(" "), words, F.lit(" ")))
    text = F.col("_words")
    matching = F.flatten(F.transform(F.filter(groups, lambda g: F.contains(text, g["word"])), lambda g: g["rules"]))
    # Steps pair the words before a finding with those inside it; the piece after the last finding has no partner.
    steps = lambda r: F.arrays_zip(
        F.transform(F.slice(F.split(text, r["pattern"], -1), 1, F.size(F.regexp_extract_all(text, r["pattern"], F.lit(0)))), _spaces).alias("gap"),
        F.transform(F.regexp_extract_all(text, r["pattern"], F.lit(0)), _spaces).alias("width"))
    cut = F.transform(matching, lambda r: F.struct(r["label"].alias("label"), r["priority"].alias("priority"),
                                                   r["number"].alias("number"), steps(r).alias("steps")))
    docs = docs.withColumn("_cut", F.filter(cut, lambda c: F.size(c["steps"]) > 0))
    docs = docs.withColumn("_found", F.array_sort(F.flatten(F.transform("_cut", _places))))
    nothing = F.filter("_found", lambda x: F.lit(False))
    return (docs.withColumn("n_words", F.when(F.length(text) <= 2, 0).otherwise(_spaces(text) - 1).cast("long"))
            .withColumn("places", F.filter("_found", lambda x: x["number"] < len(PHRASES)))
            .withColumn("licenses", F.when(F.size("_found") > 0, _uncovered(F.col("_found"))).otherwise(nothing))
            .drop("_words", "_cut", "_found"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, counted phrases, license labels and the weight of the strongest finding for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = scan_licenses(docs).select("doc_id", "n_words", "places", "licenses")
    joined = lambda x: F.coalesce(F.array_join(F.array_sort(F.array_distinct(x)), ","), F.lit(""))
    label = lambda x: F.transform(x, lambda y: y["label"])
    starts = F.transform("places", lambda x: x["start"])
    worth = F.map_from_arrays(F.array(*map(F.lit, WORTH)), F.array(*map(F.lit, WORTH.values())))
    best = F.array_max(F.transform("licenses", lambda x: -x["minus_priority"]))
    return found.select(
        "doc_id", "n_words", F.greatest(F.coalesce(F.size("places"), F.lit(0)), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(label("places")).alias("base_labels"), joined(F.concat(label("licenses"), label("places"))).alias("labels"),
        F.coalesce(F.element_at(worth, best), F.lit(0.0)).alias("score"))
