"""Replacement of personal data by keyed surrogates of the same type and format.

Found are e-mail addresses, phone numbers, card and bank account numbers, national ids, IP addresses,
secret tokens, and names: behind a form of address, behind words like "my name is", or a common given
name with a surname. Equal entities get equal surrogates in all documents, and different
ones get different surrogates. Given names and surnames count as entities of their own, and are
replaced wherever the same document mentions them again, with or without a form of address.
Without the key, a surrogate cannot be traced back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.sources.staging import staged

# Forms of address by the gender and script of the name that follows.
TITLES = {("male", "latin"): ("Mr", "Herr", "Monsieur", "Señor"), ("female", "latin"): ("Mrs", "Ms", "Frau", "Madame", "Señora"),
          ("male", "cyrillic"): ("г-н", "господин"), ("female", "cyrillic"): ("г-жа", "госпожа")}
INTRODUCTIONS = ("[Mm]y name is", "[Mm]ein Name ist", "[Ii]ch heiße", "[Jj]e m'appelle", "[Mm]on nom est", "[Mm]e llamo", "[Mm]i nombre es", "[Мм]еня зовут")
# Common given names that are neither places nor other words.
GIVEN_NAMES = {
    "male": ("Adam", "Alexander", "Andrew", "Anthony", "Antonio", "Brian", "Carlos", "Charles", "Christian", "Daniel", "David", "Edward", "Felix", "Fernando",
             "François", "Georg", "Hans", "Henri", "Jacques", "James", "Javier", "Jean", "John", "Jorge", "José", "Joseph", "Juan", "Julien", "Jürgen", "Kevin",
             "Klaus", "Louis", "Luis", "Manuel", "Martin", "Matthew", "Michael", "Michel", "Miguel", "Nicolas", "Pablo", "Patrick", "Paul", "Pedro", "Peter",
             "Philippe", "Pierre", "Richard", "Robert", "Stefan", "Stephen", "Steven", "Thomas", "Uwe", "William", "Wolfgang",
             "Александр", "Алексей", "Андрей", "Антон", "Борис", "Виктор", "Денис", "Дмитрий", "Иван", "Игорь", "Михаил", "Николай", "Олег", "Павел", "Сергей"),
    "female": ("Alice", "Amanda", "Ana", "Andrea", "Anna", "Anne", "Barbara", "Beatriz", "Camille", "Carla", "Carmen", "Caroline", "Catherine", "Christine",
               "Claire", "Claudia", "Elena", "Elizabeth", "Emily", "Emma", "Hélène", "Ingrid", "Isabel", "Jane", "Jennifer", "Jessica", "Julia", "Karen", "Katrin",
               "Laura", "Linda", "Lisa", "Lucía", "Margaret", "María", "Maria", "Marie", "Marta", "Mary", "Monika", "Nathalie", "Nicole", "Patricia", "Petra",
               "Pilar", "Rachel", "Rebecca", "Sabine", "Sandra", "Sarah", "Sophie", "Susan", "Susanne", "Teresa", "Ursula",
               "Анна", "Вера", "Дарья", "Екатерина", "Елена", "Ирина", "Мария", "Марина", "Наталья", "Нина", "Ольга", "Светлана", "Татьяна")}
# What ends an invented given name, after syllables.
NAME_ENDINGS = {("male", "latin"): ("l", "n", "r", "s"), ("female", "latin"): ("la", "lia", "na", "ra"),
                ("male", "cyrillic"): ("л", "н", "р", "с"), ("female", "cyrillic"): ("ла", "лия", "на", "ра")}
SYLLABLES = {"latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "ra", "se", "ti", "vo"), "cyrillic": ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "ра", "се", "ти", "во")}

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
CARD = r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)"
# A digit of a phone number with what may stand before it, unless an address or a card begins there.
_DIGIT = rf"(?:[ ./()-]{{0,3}}(?!{ADDRESS}|(?<!\d)(?:\d{{4}}[ -]?){{3}}\d{{4}}(?!\d))\d)"
_DATE = r"\d\d[./-]\d\d[./-]\d\d(?:\d\d)?(?![./-]?\d)"
PHONE = r"(?=[+(\d])(?:" + "|".join((  # the first character rules out most places at once
    rf"(?:\+|(?<![\p{{L}}\p{{N}}.,-])00(?=[1-9]\d{{0,2}}[ ./(-]))(?:[17]{_DIGIT}{{10}}|3[34](?: ?\(0\))?{_DIGIT}{{9}}|{_DIGIT}{{8,15}})",  # with country code
    r"(?<![\p{L}\p{N}.,-])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",  # North America
    rf"(?<![\p{{L}}\p{{N}}.,/-])(?!{_DATE})(?:\(0|(?={_DIGIT})0)[1-9]{_DIGIT}{{7,10}}",  # France, Germany, Britain: 0 and the area
    r"(?<![\p{L}\p{N}.,-])[6-9](?:\d{2}(?:[ -]\d{3}){2}|\d{2}(?:[ -]\d{2}){3}|\d[ -]\d{3}(?:[ -]\d{2}){2})",  # Spain
    r"(?<![\p{L}\p{N}.,-])8[ -]?(?:\(\d{3}\) ?|\d{3}[ -])\d{3}[ -]?\d{2}[ -]?\d{2}",  # Russia
    rf"(?<=(?:[Tt][eé]l|[Pp]hone|[Tt]el[eé]fono|[Tt]elefon|[Mm][oó]vil|[Mm]obil|[Тт]ел)[.:]{{0,2}} ?)(?=\d){_DIGIT}{{6,15}}",  # announced
)) + r")(?![\p{L}\p{N}])"
SECRET = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])"
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2}(?: ?[A-Z\d]{3}|(?: ?[A-Z\d]{4}){1,5}(?: ?[A-Z\d]{1,3})?)(?![\p{L}\p{N}])"  # IBAN
_HEX = "[0-9A-Fa-f]{1,4}"
ADDRESS_V6 = rf"(?<![\p{{L}}\p{{N}}:.])(?=[0-9A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:[0-9A-Fa-f]{{4}}:|(?:{_HEX}:){{2,6}})(?::{_HEX}){{1,5}})(?![\p{{L}}\p{{N}}:])"
NATIONAL_ID = r"(?<![\p{L}\p{N}.,-])(?:" + "|".join((
    r"\d{3}\.\d{3}\.\d{3}-\d\d",  # Brazil
    r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",  # United States
    r"(?:\d{8}|[XYZ]-?\d{7})-?[A-HJ-NP-TV-Z]",  # Spain
    r"[12] \d\d (?:0[1-9]|1[0-2]) \d[\dAB] \d{3} \d{3}(?: \d\d)?",  # France
    r"\d{3}-\d{3}-\d{3} \d\d",  # Russia
)) + r")(?![\p{L}\p{N}]|-\d)"
TITLED = {g: r"^(?:" + "|".join(t for (gender, _), titles in TITLES.items() if gender == g for t in titles) + r")\.? " for g in ("male", "female")}
_TITLE = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.? "
_INTRODUCTION = "(?:" + "|".join(INTRODUCTIONS) + ") "
_WORD = r"\p{Lu}\p{Ll}+"
NAME = (rf"(?<![\p{{L}}-])(?:(?:{_TITLE}|{_INTRODUCTION}){_WORD}(?: {_WORD})?"
        rf"|(?=\p{{Lu}}\p{{Ll}})(?:{'|'.join(n for names in GIVEN_NAMES.values() for n in names)}) {_WORD})")
ENTITY = "|".join((EMAIL, ACCOUNT, NATIONAL_ID, PHONE, ADDRESS, ADDRESS_V6, CARD, SECRET, NAME))


def _number(*parts: Column | str | int) -> Column:
    """A non-negative number that only these parts decide."""
    return F.xxhash64(*(F.lit(p) if isinstance(p, int) else p for p in parts)).bitwiseAND(F.lit(2**62 - 1))


def _pick(options: tuple[str, ...] | str, number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), (number % len(options) + 1).cast("int"))


def _same_format(entity: Column, seed: Column, letters: str) -> Column:
    """Other digits and letters in the same places and cases; all else stays."""
    def other(char: Column, at: Column) -> Column:
        number = _number(seed, at)
        return (F.when(char.rlike(r"^\d$"), (number % 10).cast("string")).when(char.rlike(r"^\p{Lu}$"), F.upper(_pick(letters, number)))
                .when(char.rlike(r"^\p{L}$"), _pick(letters, number)).otherwise(char))
    return F.array_join(F.transform(F.split(entity, ""), other), "")


def _account(entity: Column, seed: Column) -> Column:
    """Another IBAN of the same country and format, with valid check digits."""
    rest = _same_format(F.substring(entity, F.lit(5), F.length(entity)), seed, "abcdef")
    moved = F.split(F.concat(F.replace(rest, F.lit(" "), F.lit("")), F.substring(entity, 1, 2), F.lit("00")), "")

    def append(remainder: Column, char: Column) -> Column:  # letters count as 10 to 35
        number = F.when(char.rlike(r"^\d$"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97
    check = F.lit(98) - F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), append)
    return F.concat(F.substring(entity, 1, 2), F.lpad(check.cast("string"), 2, "0"), rest)


def surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The replacement of an entity; another attempt gives another one.

    A surname is an entity without its form of address, a given name one with its gender before it.
    """
    seed = F.sha2(F.concat_ws("\0", F.lit(key), attempt.cast("string"), entity), 256)
    letters = "abcdefghijklmnopqrstuvwxyz"
    domain_end = F.regexp_extract(entity, r"\.[^.@]+$", 0)
    email = F.concat(_same_format(F.regexp_replace(entity, r"\.[^.@]+$", ""), seed, letters), domain_end)
    country = F.regexp_extract(entity, r"^(?:(?:\+|00)[1-9]\d{0,2}(?=[ ./(-])|\(?0)", 0)  # or the 0 before an area
    phone = F.concat(country, _same_format(F.substring(entity, F.length(country) + 1, F.length(entity)), seed, letters))
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: (_number(seed, k) % 254 + 1).cast("string")), ".")
    found = (F.when(entity.contains("@"), email).when(entity.rlike(r"^\d+(\.\d+){3}$"), address).when(entity.rlike(r"^(?:\+|\(?0[\d ./()-]+$)"), phone)
             .when(entity.rlike(f"^(?:{ACCOUNT})$"), _account(entity, seed)))
    for script, sounds in SYLLABLES.items():
        of_script = entity.rlike(rf"\p{{Is{script.capitalize()}}}$")
        syllables = F.transform(F.sequence(F.lit(0), attempt.cast("int") + 4), lambda k: _pick(sounds, _number(seed, k)))
        found = found.when(of_script & entity.rlike(r"^\p{Lu}\p{Ll}+$"), F.initcap(F.array_join(syllables, "")))
        for gender in TITLED:  # further attempts give longer names
            given = F.concat(F.array_join(F.slice(syllables, 3, attempt.cast("int") + 3), ""), _pick(NAME_ENDINGS[gender, script], _number(seed, -1)))
            found = found.when(of_script & entity.startswith(f"{gender} "), F.initcap(given))
    return found.otherwise(_same_format(entity, seed, "abcdef"))


def _is_name(entity: Column) -> Column:
    return entity.rlike(f"^(?:{NAME})$")


def _names(entity: Column) -> Column:
    """The given name behind its gender, and the surname, as far as a mention has them.

    Without a form of address or a common given name, the last letter tells the gender.
    """
    words = F.split(F.regexp_replace(entity, f"^(?:{_TITLE}|{_INTRODUCTION})", ""), " ")
    first, titled = F.get(words, F.lit(0)), entity.rlike(f"^{_TITLE}")
    female = (F.when(titled, entity.rlike(TITLED["female"])).when(first.isin(*GIVEN_NAMES["female"]), True)
              .when(first.isin(*GIVEN_NAMES["male"]), False).otherwise(first.rlike("[aая]$")))
    given = F.concat(F.when(female, "female ").otherwise("male "), first)
    return F.when(F.size(words) > 1, F.array(given, F.get(words, F.lit(1)))).when(titled, F.array(first)).otherwise(F.array(given))


def _renamed(mention: Column, names: Column, new: Callable[[Column], Column]) -> Column:
    """A mention with each of its words replaced that is one of the names."""
    words = F.split(mention, " ")

    def other(word: Column, at: Column) -> Column:
        given = [F.concat(F.lit(f"{gender} "), word) for gender in TITLED]
        options = F.when(at == F.size(words) - 1, F.array(word, *given)).otherwise(F.array(*given, word))
        name = F.get(F.filter(options, lambda o: F.array_contains(names, o)), F.lit(0))
        return F.when(name.isNull(), word).otherwise(new(name))
    return F.array_join(F.transform(words, other), " ")


def _later_attempts(entities: DataFrame, key: str) -> DataFrame:
    """(entity, attempt) where the first surrogate is taken by another entity or is itself one."""
    named = staged(entities.select("entity", F.lit(0).alias("attempt")), "entities")
    while True:
        tried = named.withColumn("surrogate", surrogate(F.col("entity"), F.col("attempt"), key))
        rank = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "entity"))
        real = named.select(F.regexp_replace("entity", "^(?:fe)?male ", "").alias("surrogate"), F.lit(True).alias("real")).distinct()
        tried = staged(tried.withColumn("clash", rank > 1).join(real, "surrogate", "left")
                       .select("entity", "attempt", (F.col("clash") | F.coalesce("real", F.lit(False))).alias("clash")), "surrogates")
        if tried.where("clash").isEmpty():
            return tried.where("attempt > 0").select("entity", "attempt")
        named = tried.select("entity", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """All rows with entities replaced in `text`, and their number in n_replaced.

    Null and clean texts stay as they are, with 0 replacements. Needs doc_id and text; repeated rows
    are treated alike. Which surrogate an entity gets depends on the key and, where two entities
    would get the same one, on the other entities of the table.
    """
    docs = docs.drop("n_replaced").withColumn("__tmp_row", F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.xxhash64("text")))
    found = docs.select("__tmp_row", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("__tmp_found")).where(F.size("__tmp_found") > 0)
    names = F.array_distinct(F.flatten(F.transform(F.filter("__tmp_found", _is_name), _names)))
    found = staged(found.dropDuplicates(["__tmp_row"]).withColumn("__tmp_names", names), "mentions")
    entities = F.array_union(F.filter("__tmp_found", lambda e: ~_is_name(e)), "__tmp_names")
    seen = staged(found.select("__tmp_row", F.explode(entities).alias("entity")), "mentioned")
    later = _later_attempts(seen.select("entity").distinct(), key)
    attempts = (seen.join(later, "entity").groupBy("__tmp_row")
                .agg(F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("__tmp_attempts")))
    docs = docs.join(found.join(attempts, "__tmp_row", "left"), "__tmp_row", "left")

    name = F.concat(F.lit("(?:"), F.array_join(F.transform("__tmp_names", lambda n: F.regexp_replace(n, "^(?:fe)?male ", "")), "|"), F.lit(")"))
    mention = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])"), name, F.lit("(?: "), name, F.lit(r")*(?![\p{L}\p{N}])"))
    named = F.size("__tmp_names") > 0
    docs = docs.withColumn("__tmp_pattern", F.when(named, mention).otherwise(ENTITY))
    docs = docs.withColumn("__tmp_found", F.when(named, F.regexp_extract_all("text", F.col("__tmp_pattern"), F.lit(0))).otherwise(F.col("__tmp_found")))

    def new(entity: Column) -> Column:
        return surrogate(entity, F.coalesce(F.try_element_at("__tmp_attempts", entity), F.lit(0)), key)

    is_name = lambda e: _is_name(e) | e.rlike(rf"^{_WORD}(?: {_WORD})*$")
    replaced = F.transform("__tmp_found", lambda e: F.when(is_name(e), _renamed(e, F.col("__tmp_names"), new)).otherwise(new(e)))
    pieces = F.arrays_zip(F.split("text", F.col("__tmp_pattern"), -1).alias("kept"), replaced.alias("new"))
    text = F.array_join(F.transform(pieces, lambda p: F.concat(p["kept"], F.coalesce(p["new"], F.lit("")))), "")
    return (docs.withColumns({"text": F.when(F.size("__tmp_found") > 0, text).otherwise(F.col("text")), "n_replaced": F.coalesce(F.size("__tmp_found"), F.lit(0))})
            .drop("__tmp_row", "__tmp_found", "__tmp_names", "__tmp_pattern", "__tmp_attempts"))
