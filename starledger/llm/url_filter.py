"""Filter pages by url: rules first, then a logistic regression on hashed character n-grams.

The model learns from a small table of labelled urls; ``examples()`` is one for general use, made of
words that site names are put together from. Rules
and labels are policy that people write, so they come as Python values; pages are judged by
DataFrame functions alone, without a shuffle. A null url, or one without ``://``, has an empty
host and path: no rule fits it, and the model judges what is left, nothing.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.frames import small_table

GRAMS = (3, 4, 5)
FEATURES = 1 << 16

#: (verdict, host, path): a rule holds for the host and its subdomains, where the path starts so.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Words that sites to block have in their names: gambling, sex, pills, quick money, pirated and fake goods.
BLOCKED_WORDS = """
casino poker slots jackpot roulette blackjack betting bets sportsbet bookmaker bingo lottery gambling odds
porn porno xxx sex sexy adult nude nudes escort escorts camgirls hentai erotic milf fetish hookup singles strip
viagra cialis pharmacy pharma pills meds steroids painkillers weightloss diet-pills
payday loans cashadvance quickcash fastcash easymoney getrich forex binaryoptions giveaway freebonus
warez torrent torrents crack cracked keygen serials nulled piratebay freemovies streamfree replica replicas fakewatches
clickads adserver popads adtrack traffic-exchange
""".split()
#: Words of ordinary sites, some of them close to the ones above: sussex, middlesex, analysis, therapist.
ALLOWED_WORDS = """
news daily courier gazette observer chronicle herald tribune times radio press magazine journal review weekly
university college school academy library museum archive institute research science physics chemistry biology
mathematics history philosophy geography language dictionary encyclopedia wiki education students teachers
city council parliament government ministry court police fire hospital clinic health medicine doctor nurse dentist
therapist sussex essex middlesex analysis assets classic glasshouse scunthorpe
travel hotel railway airport airline ferry bus maps weather climate ocean mountain river lake forest garden gardening
farm orchard bakery kitchen recipes cooking restaurant coffee tea wine cheese bread market shop store books bookstore
music orchestra concert theatre film cinema photography painting gallery design architecture fashion craft knitting
football cricket tennis cycling running swimming chess sports fitness yoga outdoor camping fishing sailing
software developer linux python database cloud hosting forum blog notes docs support engineering electronics
bank insurance pension accounting law lawyer jobs careers business finance economy energy solar water carpenter
children parents family pets dogs cats birds horses village church charity volunteers foundation community
""".split()
#: What surrounds such a word tells nothing: both kinds get the same names, endings and paths by chance.
NAMES = ["{}", "{}{}", "{1}{0}", "{}-{}", "{1}-{0}", "{}s", "{1}{0}s", "{}247", "{1}{0}{1}"]
HOSTS = ["{}.com", "www.{}.org", "m.{}.net", "blog.{}.com", "{}.tv", "{}.info", "www.{}.com", "{}.example.com", "{}.biz", "{}.co.uk", "{}.de"]
PATHS = ["/en/4033.html", "/de/6652", "/fr/1524/", "/", "/es/98", "/index.html", "/en/7617/", "/2024/05/page",
         "/de/1373.html", "/fr/8798", "/en/482", ""]


#: Frequent letter pairs of several languages; names made of them mean nothing, and such sites are ordinary.
PAIRS = "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur".split()


def examples(count: int = 6000) -> list[tuple[str, str]]:
    """Labelled table of ``count`` made-up urls: (verdict, url).

    A third of the names have a word that decides; it may stand beside any ordinary word or a name
    without meaning. The others consist of such words and names alone.
    """
    draw, found = random.Random(1), []

    def ordinary() -> str:
        return draw.choice(ALLOWED_WORDS) if draw.random() < 0.5 else "".join(draw.choices(PAIRS, k=draw.randint(2, 4)))

    for i in range(count):
        verdict, word = ("allow", ordinary()) if i % 3 else ("block", BLOCKED_WORDS[i // 3 % len(BLOCKED_WORDS)])
        host = draw.choice(HOSTS).format(draw.choice(NAMES).format(word, ordinary()))
        found.append((verdict, f"https://{host}{draw.choice(PATHS)}"))
    return found


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: str, part: str) -> Column:
    """Column of the ``host`` (A-Z lower-cased) or ``path`` of a url column."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", 1 if part == "host" else 2)
    return _lower(found) if part == "host" else found


def fitting_rule(rules: Sequence[tuple[str, str, str]], result: str) -> Column:
    """Column of the ``verdict`` or the text of the longest rule that fits host and path, else null."""
    found = F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.lit(verdict if result == "verdict" else host + path)).otherwise(found)
    return found


def _grams() -> Column:
    """Character n-grams of host and path, marked off at both ends."""
    text = F.concat(F.lit("^"), "host", F.lower("path"), F.lit("$"))

    def of_length(n: int) -> Column:
        last = F.greatest(F.length(text) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.substr(text, i, F.lit(n)))

    return F.concat(*map(of_length, GRAMS))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                labelled: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Judge every page (page_id, url): page_id, host, path, rule and verdict (allow or block).

    ``labelled`` holds (verdict, url), of both verdicts; by default ``examples()``.
    """
    parts = [url_part("url", "host").alias("host"), url_part("url", "path").alias("path")]
    known = small_table(pages.sparkSession, [{"label": v == "block", "url": u} for v, u in labelled or examples()],
                        "label boolean, url string")
    train = known.select(F.col("label").cast("double"), *parts).withColumn("grams", _grams()).coalesce(1).cache()
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.001, maxIter=100, standardization=False)]).fit(train)
    train.unpersist()
    judged = model.transform(pages.select("page_id", *parts).withColumn("grams", _grams()))
    learnt = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", fitting_rule(rules, "rule").alias("rule"),
                         F.coalesce(fitting_rule(rules, "verdict"), learnt).alias("verdict"))
