"""Personal data replaced by keyed surrogates of the same type.

An entity (e-mail address, phone or card number, IP address, account number,
credential, titled name) becomes another one of its kind: digits stay digits,
letters stay letters of their case and script, separators stay where they are, a
titled name keeps its title's gender, and where its words stand in the same text
without the title, they get the same invented words. The same entity gets the same surrogate in
every document under one key. Different entities get different ones: surrogates
that two entities share, or that some text holds as an entity of its own, are
found over the whole table and drawn again, in a longer format once their own has
none left. Names are drawn word by word and initials change by one keyed order of
letters, so a surname keeps its surrogate in every name that holds it. Quoted values without letters or digits (``"********"``) hide a secret
already and stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_path

#: Titles by the gender they tell, and the names that may follow them.
FEMALE_TITLES = r"Mrs\.?|Ms\.?|Miss|Frau|Mme\.?|Madame|Señora|Sra\.|г-жа|госпожа"
MALE_TITLES = r"Mr\.?|Herrn?|Monsieur|Señor|Sr\.|г-н|господин"
#: An initial or a word of a name, without the s of its genitive.
PART = r"(?<![\p{L}\p{N}])(?!(?:Dr|Prof)(?!\p{L}))\p{Lu}(?:\.|\p{L}*+(?:(?!['’]s(?!\p{L}))['’]\p{L}++|-\p{Ll}++)*+)"
#: What may stand between two parts, and capitalised words that start something new.
LINK = r"(?: (?:van|von|zu|der|den|ter|ten|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|ben|af|av|y|Dr\.|Prof\.))*+ (?:[dl]['’])?"
NEW = (r"(?:[AI](?!\.)|The|This|That|He|She|It|We|You|They|His|Her|And|But|Or|If|In|On|At|As|For|From|To|With|When|Then|There|Der|Die|Das|Er|Sie|Und|Aber"
       r"|Il|Elle|Et|Mais|Ella|Pero|Он|Она|Но|И|В|Mrs?|Ms|Miss|Frau|Herrn?|Mme|Madame|Monsieur|Señora?|Sra?)(?!\p{L})")
NAME = rf"{LINK}{PART}(?:(?:-|(?<=\.)|{LINK})(?!{NEW}){PART})*+"

#: Kinds of entities in the order in which they are looked for. All start where
#: no letter or digit stands before them, which is checked once for all kinds.
START, END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
PATTERNS = {
    # First, as a quoted secret can hold what looks like another kind.
    "quoted": (r"(?<=[\"'])(?<=(?i:token|secret|password|passwd|api[_-]?key)[\"']? ?[=:] ?[\"'])"
               r"(?=[^\s\"'\p{L}\p{N}]*+[\p{L}\p{N}])[^\s\"']{6,}+(?=[\"'])"),
    "card": rf"(?<![.-])\d{{4}}([ -]?)\d{{4}}\1\d{{4}}\1\d{{1,7}}{END}(?![.-]\d)",
    "ip": rf"(?<!\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d){END}(?!\.\d)",
    "phone": (r"(?<!\+)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
              rf"|\(\d{{3}}\) ?\d{{3}}[ .-]\d{{4}}|\d{{3}}[.-]\d{{3}}[.-]\d{{4}}){END}"),
    "social": rf"(?<!-)\d{{3}}-\d{{2}}-\d{{4}}{END}(?!-)",
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "iban": rf"[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?{END}",
    "woman": rf"(?:{FEMALE_TITLES}){NAME}",
    "man": rf"(?:{MALE_TITLES}){NAME}",
    "credential": rf"(?:[0-9a-f]{{32,128}}|AKIA[0-9A-Z]{{16}}|gh[pousr]_[0-9A-Za-z]{{36}}|sk-[0-9A-Za-z]{{20,64}}){END}",
}
#: Characters that an entity of these kinds starts with, to rule them out at once.
FIRST = {"card": r"\d", "ip": r"\d", "phone": r"[\d+(]", "social": r"\d", "iban": "[A-Z]", "woman": "[MFSг]", "man": "[MHSг]"}
ANY = START + "(?:" + "|".join(f"(?={FIRST[k]})(?:{p})" if k in FIRST else f"(?:{p})" for k, p in PATTERNS.items()).replace(
    r"\1", r"\k<gap>").replace("([ -]?)", "(?<gap>[ -]?)") + ")"
TITLE = rf"^(?:{FEMALE_TITLES}|{MALE_TITLES})(?= )"
INITIAL = r"^\p{L}\.?$"
#: Syllables of the invented names, and their endings by gender.
SYLLABLES = {"latin": "ba be bo da de di do fa fe ga go ka ke ki ko la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa se si so ta te ti to va ve vi".split(),
             "cyrillic": "ба бе бо ва ве ви го да де ди до за зе ка ки ко ла ле ли ло ма ме ми мо на не ни но па пе ра ре ри ро са се си со та те ти то".split()}
ENDINGS = {("latin", "woman"): "na", ("latin", "man"): "n", ("cyrillic", "woman"): "на", ("cyrillic", "man"): "н"}
#: Capitals of which an initial becomes another one of the same row; others stay.
LETTERS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"]
#: Times that a surrogate is drawn in the entity's own format; later ones are longer.
DRAWS = 24


def entities(text: Column) -> Column:
    """The entities of a text in their order, repeats included."""
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def kind_of(entity: Column) -> Column:
    """The kind of an entity; its context is gone, so the rest are credentials."""
    whole = lambda k: entity.rlike(f"^(?:{PATTERNS[k]})$")
    kinds = [k for k in PATTERNS if k not in ("quoted", "credential")]
    return reduce(lambda rest, k: F.when(whole(k), k).otherwise(rest), reversed(kinds), F.lit("credential"))


def _rewritten(text: Column, pattern: str | Column, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new`` of every match in the match's place."""
    return _joined(F.split(text, pattern, -1), F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), new))


def _joined(between: Column, new: Column) -> Column:
    return F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _byte(digest: Column, i: Column) -> Column:
    return F.conv(F.substring(digest, (i % 64 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")


def _pick(choices: str, digest: Column, i: Column) -> Column:
    return F.substring(F.lit(choices), _byte(digest, i) % len(choices) + 1, F.lit(1))


def _masked(value: Column, digest: Column) -> Column:
    """Every digit and letter replaced by one of its sort, at its place."""
    def one(c: Column, i: Column, digest: Column, hexadecimal: Column) -> Column:
        return (F.when(c.rlike(r"\p{N}"), _pick("0123456789", digest, i)).when(hexadecimal, _pick("abcdef", digest, i))
                .when(c.rlike(r"(?=\p{IsCyrillic})\p{Lu}"), _pick("АБВГДЕЖЗИКЛМНОПРСТУФ", digest, i))
                .when(c.rlike(r"\p{IsCyrillic}"), _pick("абвгдежзиклмнопрстуф", digest, i))
                .when(c.rlike(r"\p{Lu}"), _pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", digest, i))
                .when(c.rlike(r"\p{L}"), _pick("abcdefghijklmnopqrstuvwxyz", digest, i)).otherwise(c))

    # An array of one value makes the digest once, not for every character.
    once = F.array(F.struct(digest.alias("digest"), value.rlike("^[0-9a-f]+$").alias("hexadecimal")))
    characters = F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))
    return F.array_join(F.flatten(F.transform(once, lambda o: F.transform(characters, lambda c, i: one(c, i, o["digest"], o["hexadecimal"])))), "")


def _digest(of: Column, key: str, draw: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), of, draw.cast("string")), 512)


def _longer(draw: Column) -> Column:
    return F.greatest(draw - (DRAWS - 1), F.lit(0))


def _name_parts(name: Column) -> Column:
    return F.regexp_extract_all(F.regexp_replace(name, TITLE, ""), F.lit(PART), F.lit(0))


def drawn_parts(entity: Column) -> Column:
    """What surrogates are drawn for: the words of a titled name in lower case,
    each after a space, or the whole of another entity."""
    words = F.filter(_name_parts(entity), lambda w: ~w.rlike(INITIAL))
    return F.when(entity.rlike(TITLE), F.transform(words, _as_drawn)).otherwise(F.array(entity))


def _as_drawn(word: Column) -> Column:
    return F.concat(F.lit(" "), F.lower(word))


def _stem(word: Column, key: str, draw: Column) -> Column:
    """The invented word for a word of a name, in lower case and without the ending of a gender."""
    own = _digest(F.lower(word), key, draw)

    def stem(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        part = lambda n: F.element_at(syllables, _byte(own, n) % len(SYLLABLES[script]) + 1)
        return F.array_join(F.transform(F.sequence(F.lit(0), 3 + _longer(draw)), part), "")

    return F.when(word.rlike(r"\p{IsCyrillic}"), stem("cyrillic")).otherwise(stem("latin"))


def other_name(name: Column, key: str, draw: Callable[[Column], Column]) -> Column:
    """A titled name with other words; ``draw`` tells the drawing of each. Initials
    follow one order of letters, so different ones stay different."""
    title = F.regexp_extract(name, TITLE, 0)
    rows = [sorted(row, key=lambda c: hashlib.sha256(f"{key}\x1f{c}".encode()).digest()) for row in LETTERS]
    old, new = ("".join(c for row in rows for c in row[i:] + row[:i]) for i in (0, 1))

    def word(w: Column) -> Column:
        endings = {s: F.when(title.rlike(f"^(?:{FEMALE_TITLES})$"), ENDINGS[s, "woman"]).otherwise(ENDINGS[s, "man"]) for s in SYLLABLES}
        ending = F.when(w.rlike(r"\p{IsCyrillic}"), endings["cyrillic"]).otherwise(endings["latin"])
        return F.when(w.rlike(INITIAL), F.translate(w, old, new)).otherwise(F.concat(F.initcap(_stem(w, key, draw(w))), ending))

    return F.concat(title, _rewritten(F.substring(name, F.length(title) + 1, F.length(name)), PART, word))


def surrogate(entity: Column, key: str, draw: Column) -> Column:
    """The replacement of an entity, or of one of its :func:`drawn_parts`, at its
    ``draw``-th drawing under ``key``. From the drawing ``DRAWS`` on it is longer
    than the entity's own format allows."""
    kind = kind_of(entity)
    digest = _digest(entity, key, draw)
    longer = _longer(draw)
    more = F.translate(F.substring(digest, F.lit(1), 8 * longer), "abcdef", "012345")
    octet = lambda n: (_byte(digest, F.lit(n))).cast("string")
    # The block from 240 on is reserved, so no surrogate is anyone's address.
    address = F.concat_ws(".", (240 + _byte(digest, F.lit(0)) % 15).cast("string"), octet(1), octet(2), octet(3))
    # So is this one, which is kept for documentation.
    long_address = F.concat(F.lit("2001:db8"), F.regexp_replace(F.substring(digest, 1, 24), "(.{4})", ":$1"))
    email = F.concat(_masked(F.substring_index(entity, "@", 1), digest), F.lit("@"), F.substring(digest, 100, 8), more, F.lit(".example.com"))
    prefix = F.regexp_extract(entity, r"^(\+\d{1,3}(?=[ .(-])|AKIA|gh._|sk-|[A-Z]{2}(?=\d))?", 1)
    same_prefix = F.concat(prefix, _masked(F.substring(entity, F.length(prefix) + 1, F.length(entity)), digest), more)

    word = F.substring(entity, F.lit(2), F.length(entity))
    return (F.when(entity.startswith(" "), F.concat(F.lit(" "), _stem(word, key, draw))).when(kind == "email", email).when(kind == "ip", F.when(longer == 0, address).otherwise(long_address))
            .when(kind.isin("woman", "man"), other_name(entity, key, lambda _: draw)).when(kind.isin("phone", "credential", "iban"), same_prefix).otherwise(F.concat(_masked(entity, digest), more)))


def redrawn_entities(spark: SparkSession, found: DataFrame, key: str) -> DataFrame | None:
    """(entity, draw) of the entities whose first surrogate was taken, None if
    there are none. ``found`` has a column entity, with names in their words. Of entities that draw one
    surrogate together the first by name keeps it, unless it was drawn before or is
    itself an entity. Every round works on what the round before left over."""
    paths = [run_path(spark, "surrogates")]
    found.select("entity").distinct().withColumn("surrogate", surrogate(F.col("entity"), key, F.lit(0))).withColumn("draw", F.lit(0)).write.parquet(paths[0])
    # Invented words of names are compared without their endings, so the texts' own ones are too.
    own = F.when(F.col("entity").startswith(" "), F.regexp_replace("entity", "(?:na?|на?)$", "")).otherwise(F.col("entity"))
    originals = spark.read.parquet(paths[0]).select(own.alias("surrogate"))
    taken = originals
    for draw in count(1):
        last = spark.read.parquet(paths[-1])
        clear = last.groupBy("surrogate").agg(F.min("entity").alias("entity")).join(taken, "surrogate", "left_anti").select("entity")
        path = run_path(spark, "redrawn")
        (last.select("entity").join(clear, "entity", "left_anti")
         .select("entity", surrogate(F.col("entity"), key, F.lit(draw)).alias("surrogate"), F.lit(draw).alias("draw")).write.parquet(path))
        if spark.read.parquet(path).isEmpty():
            break
        taken = originals.unionByName(spark.read.parquet(*paths).select("surrogate"))
        paths.append(path)
    return spark.read.parquet(*paths[1:]).groupBy("entity").agg(F.max("draw").alias("draw")) if paths[1:] else None


def name_words(found: Column, new: Column) -> Column:
    """(old, new) of the words in the titled names among some entities and their
    surrogates, the old ones in lower case."""
    pairs = F.filter(F.arrays_zip(found.alias("old"), new.alias("new")), lambda e: e["old"].rlike(TITLE))
    words = F.transform(pairs, lambda e: F.zip_with(_name_parts(e["old"]), _name_parts(e["new"]), lambda a, b: F.struct(F.lower(a).alias("old"), b.alias("new"))))
    return F.flatten(words)


def mention_pattern(words: Column) -> Column:
    """Matches each of the ``words`` of names, and initials before it; null if
    there is no word of two letters or more."""
    whole = F.filter(F.array_distinct(words["old"]), lambda w: w.rlike(r"^\p{L}.*\p{L}$"))
    either = F.array_join(F.sort_array(whole, asc=False), "|")  # longer ones before their beginnings
    return F.when(F.size(whole) > 0, F.concat(F.lit(START + r"(?:\p{Lu}\.[ -]?)*+(?=\p{Lu})(?iu:"), either, F.lit(")" + END)))


def _renamed(mention: Column, words: Column) -> Column:
    """A mention with the invented words for its own ones."""
    first = lambda test: F.get(F.filter(words, test), F.lit(0))["new"]
    word = F.regexp_extract(mention, r"\p{L}[^ .]*+$", 0)
    initials = F.substring(mention, F.lit(1), F.length(mention) - F.length(word))
    initials = _rewritten(initials, r"\p{Lu}", lambda c: F.coalesce(F.substring(first(lambda w: F.startswith(w["old"], F.lower(c))), 1, 1), c))
    return F.coalesce(F.concat(initials, first(lambda w: w["old"] == F.lower(word))), mention)


def replace_entities(spark: SparkSession, documents: DataFrame, key: str, text_col: str = "text",
                     count_col: str | None = None) -> DataFrame:
    """``documents`` with every entity in ``text_col`` replaced, everything else
    in its place. Keeps rows, repeats and other columns; null texts stay null.
    ``count_col`` names a new column for the number of entities replaced, names
    without a title not counted."""
    path = run_path(spark, "entities")
    drawn = F.flatten(F.transform(entities(F.col(text_col)), drawn_parts))
    documents.select(F.xxhash64(text_col).alias("_text"), F.explode(drawn).alias("entity")).write.parquet(path)
    found = spark.read.parquet(path)
    draws = redrawn_entities(spark, found, key)
    rows = documents.withColumn("_found", F.coalesce(entities(F.col(text_col)), F.array().cast("array<string>")))
    if draws is None:
        rows = rows.withColumn("_draws", F.lit(None).cast("map<string,int>"))
    else:
        # Only texts with a redrawn entity get a map of them; written first, so the join moves no texts while it is small.
        by_text = (found.distinct().join(draws, "entity").groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("entity", "draw"))).alias("_draws")))
        path = run_path(spark, "draws")
        by_text.write.parquet(path)
        rows = rows.join(spark.read.parquet(path), F.xxhash64(text_col) == F.col("_text"), "left").drop("_text")
    draw = lambda e: F.coalesce(F.element_at("_draws", e), F.lit(0))
    new = lambda e: F.when(e.rlike(TITLE), other_name(e, key, lambda w: draw(_as_drawn(w)))).otherwise(surrogate(e, key, draw(e)))
    rows = rows.withColumn("_surrogates", F.transform("_found", new))
    rows = rows.withColumn("_words", name_words(F.col("_found"), F.col("_surrogates"))).withColumn("_mention", mention_pattern(F.col("_words")))
    between = F.split(F.col(text_col), ANY, -1)
    renamed = F.transform(between, lambda part: _rewritten(part, F.col("_mention"), lambda m: _renamed(m, F.col("_words"))))
    joined = _joined(F.when(F.col("_mention").isNull(), between).otherwise(renamed), F.col("_surrogates"))
    text = F.when(F.size("_found") == 0, F.col(text_col)).otherwise(joined)
    out = rows.withColumn("_new", text)
    columns = [F.col("_new").alias(c) if c == text_col else F.col(f"`{c}`") for c in documents.columns if c != count_col]
    return out.select(*columns, *([F.size("_found").alias(count_col)] if count_col else []))
