"""Licence scan by sentence rules.

A text is cut into sentences, each is normalised and mapped to the identifiers
of the licence sentences and names in it, and the identifiers, in their order,
are matched against ordered rules.  A rule takes its sentences out, so a later, more
general one does not see them again.  All work is done by DataFrame
expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _creative_commons(short: str, name: str) -> str:
    return rf"\bcc[- ]{short}\b|(creative commons )?{name}|creativecommons\.org/licenses/{short}\b"


#: Identifier and pattern of each known sentence, in lower case with single spaces.  Where several fit at one place, the
#: first counts, so specific ones stand before general ones and begin no later.
SENTENCES = [
    # references to a licence by name
    ("SpdxTag", r"spdx-license-identifier: ?[( ]*[a-z0-9].*"),
    ("AgplRef", r"\b(affero general public licen[sc]e|agpl(v?[13])?)\b"),
    ("LgplRef", r"\b((lesser|library) general public licen[sc]e|lgpl(v?[23])?)\b"),
    ("Gpl3Ref", r"\b(gnu general public licen[sc]e|(gnu )?gpl)(,? ?v(ersion|\.)?)?[ -]?3\b"),
    ("Gpl2Ref", r"\b(gnu general public licen[sc]e|(gnu )?gpl)(,? ?v(ersion|\.)?)?[ -]?2\b"),
    ("GplVersion3", r"\beither version 3 of the license, or"),
    ("GplVersion2", r"\beither version 2 of the license, or"),
    ("GplRef", r"\b(gnu general public licen[sc]e|gnu gpl|licen[sc]e: gpl)\b"),
    ("FdlRef", r"\b(gnu free documentation licen[sc]e|gfdl)\b"),
    ("ApacheRef", r"\bapache licen[sc]e\b|\bapache[ -]2\.0\b|\blicen[sc]e: apache\b"),
    ("MozillaRef", r"\bmozilla public licen[sc]e\b|\bmpl[ -]?[12]\.[01]\b"),
    ("EclipseRef", r"\beclipse public licen[sc]e\b|\bepl[ -]?[12]\.0\b"),
    ("BoostRef", r"\bboost software licen[sc]e\b|\bbsl-1\.0\b"),
    ("MitRef", r"\bmit licen[sc]e\b|\blicen[sc]e: (the )?mit\b"),
    ("BsdRef", r"\bbsd[- ]style licen[sc]e\b|\b(new|simplified|modified|[23]-clause) bsd\b|\bbsd licen[sc]e\b|\blicen[sc]e: bsd\b"),
    ("CcByNcNd", _creative_commons("by-nc-nd", "attribution[ -]non-?commercial[ -]no[ -]?deriv")),
    ("CcByNcSa", _creative_commons("by-nc-sa", "attribution[ -]non-?commercial[ -]share[ -]?alike")),
    ("CcByNc", _creative_commons("by-nc", "attribution[ -]non-?commercial")),
    ("CcByNd", _creative_commons("by-nd", "attribution[ -]no[ -]?deriv")),
    ("CcBySa", _creative_commons("by-sa", "attribution[ -]share[ -]?alike")),
    ("CcBy", r"\bcc[- ]by\b|creative commons attribution\b|creativecommons\.org/licenses/by\b"),
    ("Cc0", r"\bcc0\b|creative commons zero|creativecommons\.org/publicdomain/zero\b"),
    # sentences of licence texts
    ("MitGrant", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("MitNotice", r"the above copyright notice and this permission notice shall be included"),
    ("MitWarranty", r"the software is provided \W?as is\W?, without warranty of any kind"),
    ("MitLiability", r"in no event shall the authors or copyright holders be liable"),
    ("IscGrant", r"permission to use, copy, modify, and(/or)? distribute this software for any purpose"),
    ("BsdGrant", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BsdSource", r"redistributions of source code must retain the above copyright notice"),
    ("BsdBinary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("BsdEndorse", r"\bneither the names? of "),
    ("BsdWarranty", r"this software is provided by the "),
    ("ZlibWarranty", r"this software is provided \W?as[- ]is\W?, without any express or implied warranty"),
    ("ZlibGrant", r"permission is granted to anyone to use this software for any purpose, including commercial"),
    ("PublicDomain", r"released into the public domain|dedicated to the public domain"),
    ("Reserved", r"\ball rights reserved\b"),
]

#: Words without one of which a text has none of the sentences.
HINTS = ["licen", "gpl", "gfdl", "apache", "mpl", "epl", "bsl-", "bsd", "creative", "attribution", "cc0", "copyright", "permission", "warrant",
         "redistribution", "endorse", "domain", "reserved"]
_HINT = r"\bcc[-\s]+by"

#: What the whole sentence must fit for those that are known by their beginning and end.
WHOLE = {
    "BsdEndorse": r"(?s)^(?>.*?\bneither the names? of )(?>.*? may be used to endorse or promote products)",
    "BsdWarranty": r"(?s)^(?>.*?this software is provided by the )(?>.*? \W?as is\W? and any express or implied warranties)",
}

#: A tag with its whole expression, whose operators are in capitals.
_SPDX = r"((?i)spdx-license-identifier:)[ \t]*+\n?[ \t]*+((?:[( \t]*+[a-zA-Z0-9.+:-]++[) \t]*+(?:AND|OR|WITH)(?=[( \t]))*+[( \t]*+[a-zA-Z0-9.+:-]++(?:[ \t]*+\))*+)"

#: Licence and the sentences it consists of, in order; ``*`` allows others between.  Tried from the top.
RULES = [
    ("BSD-3-Clause", "BsdGrant * BsdSource * BsdBinary * BsdEndorse"),
    ("BSD-2-Clause", "BsdGrant * BsdSource * BsdBinary"),
    ("MIT", "MitGrant * MitNotice * MitWarranty"),
    ("MIT", "MitGrant"),
    ("ISC", "IscGrant"),
    ("Zlib", "ZlibWarranty * ZlibGrant"),
    ("AGPL", "AgplRef"),
    ("LGPL", "LgplRef"),
    ("GPL-3.0", "GplRef * GplVersion3"),
    ("GPL-2.0", "GplRef * GplVersion2"),
    ("GPL-3.0", "Gpl3Ref"),
    ("GPL-2.0", "Gpl2Ref"),
    ("GPL", "GplRef"),
    ("Apache-2.0", "ApacheRef"),
    ("MPL", "MozillaRef"),
    ("EPL", "EclipseRef"),
    ("BSL-1.0", "BoostRef"),
    ("GFDL", "FdlRef"),
    ("MIT", "MitRef"),
    ("BSD", "BsdRef"),
    ("CC-BY-NC-ND", "CcByNcNd"),
    ("CC-BY-NC-SA", "CcByNcSa"),
    ("CC-BY-NC", "CcByNc"),
    ("CC-BY-ND", "CcByNd"),
    ("CC-BY-SA", "CcBySa"),
    ("CC-BY", "CcBy"),
    ("CC0-1.0", "Cc0"),
    ("public domain", "PublicDomain"),
    ("all rights reserved", "Reserved"),
]

#: Licences that let a text be used commercially and changed, without terms for what is made from it.
PERMISSIVE = ["BSD-3-Clause", "BSD-2-Clause", "BSD", "MIT", "ISC", "Zlib", "Apache-2.0", "BSL-1.0", "CC-BY", "CC0-1.0", "public domain"]
#: Tagged licences of that kind.
PERMISSIVE_TAG = r"^(mit(-0|-modern-variant)?|isc|zlib|0bsd|bsd-[1-4]-clause.*|apache-[12]\.[01]|bsl-1\.0|cc-by-[1-4]\.[05]|cc0-1\.0|unlicense|wtfpl|postgresql|python-2\.0|ncsa)$"


def sentences(text: Column) -> Column:
    """Normalised sentences: comment marks dropped, white space single, lower case.

    A sentence ends at ``.``, ``!``, ``?``, ``;`` or ``:`` before white space,
    at an empty line and after a licence tag; other line breaks may lie within one.
    """
    plain = F.regexp_replace(text, r"(?m)^[ \t]*(//+|/?\*+/?|#+|--+|;+)[ \t]?", "")
    parts = F.split(F.regexp_replace(plain, _SPDX, "$1 $2\n\n"), r"(?<=[.!?;:])(?<!(?i)(?:identifier|licen[sc]e):)\s+|\n\s*\n")
    return F.transform(parts, lambda s: F.lower(F.trim(F.regexp_replace(s, r"\s+", " "))))


def _may_be_permissive(expression: Column) -> Column:
    """Whether a reader may choose permissive licences alone under an expression with ``and``, ``or`` and brackets."""
    plain = F.regexp_replace(F.regexp_replace(expression, r" with [^ ()]+", ""), r"[()]", " $0 ")
    words = F.filter(F.split(plain, " +"), lambda w: w != "")
    values = F.transform(words, lambda w: F.when(w.rlike(r"^(and|or|[()])$"), w).when(w.rlike(PERMISSIVE_TAG), F.lit("1")).otherwise(F.lit("0")))
    start = F.concat(F.lit("( "), F.array_join(values, " "), F.lit(" )"))
    depth = F.size(F.filter(values, lambda v: v == "("))

    def innermost(state: Column, _: Column) -> Column:  # true: some part between "or"s has only ones
        true = F.regexp_replace(state, r"\( (?:[01andor ]* or )?1(?: and 1)*+ (?:or [01andor ]*)?\)", "t")
        return F.translate(F.regexp_replace(true, r"\( [01andor ]*\)", "0"), "t", "1")

    return F.aggregate(F.sequence(F.lit(0), depth), start, innermost) == "1"


def _identifiers(text: Column) -> Column:
    """Identifiers of all that is known in a text's sentences, in order; a tag gives one for each licence of its expression."""
    known = F.lit("|".join(f"(?:{pattern})" for _, pattern in SENTENCES))
    low = F.lower(text)
    hinted = reduce(or_, [F.contains(low, F.lit(h)) for h in HINTS]) | low.rlike(_HINT)
    own = F.when(hinted, sentences(text)).otherwise(F.array().cast("array<string>"))
    found = F.transform(own, lambda s: F.struct(s.alias("sentence"), F.regexp_extract_all(s, known, F.lit(0)).alias("parts")))

    def named(part: Column) -> Column:
        out = F.lit(None).cast("string")
        for name, pattern in reversed(SENTENCES):
            out = F.when(part.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(out)
        licences = F.regexp_replace(F.substring_index(part, "identifier:", -1), r" with [^ ()]+|[()]", " ")
        free = _may_be_permissive(F.substring_index(part, "identifier:", -1))
        parts = F.split(F.trim(licences), r" +(?:(?:and|or) +)?")
        tags = F.flatten(F.transform(F.array(free), lambda free: F.transform(parts, lambda x: F.concat(  # worked out once
            F.when(free & ~x.rlike(PERMISSIVE_TAG), F.lit("SpdxChoice:")).otherwise(F.lit("Spdx:")), x))))
        return F.when(part.startswith("spdx-"), tags).otherwise(F.array(out))

    def of_sentence(x: Column) -> Column:
        out = F.flatten(F.transform(x["parts"], named))
        for name, pattern in WHOLE.items():
            out = F.array_remove(out, F.when(x["sentence"].rlike(pattern), F.lit("")).otherwise(F.lit(name)))
        version = F.exists(x["parts"], lambda p: p.rlike(r"^(gnu )?(gpl|general public license).*[23]$"))
        return F.array_remove(out, F.when(version, F.lit("GplRef")).otherwise(F.lit("")))  # "GNU GPL (GPL v3)" names one licence

    return F.flatten(F.transform(F.filter(found, lambda x: F.size(x["parts"]) > 0), of_sentence))


def _licences(identifiers: Column) -> Column:
    """Licences of the rules that hold, from ``identifiers`` with a space on either side of each.

    Whether a rule's sentences occur in order is asked first, in one pass
    without backtracking.  No pattern repeats a group, for which Java would
    need stack space in proportion to the number of sentences.
    """
    parts = [(name, [f" {sentence} " for sentence in rule.split(" * ")]) for name, rule in RULES]
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("^" + "".join(f"(?>.*?{s})" for s in own)).alias("holds"),
                               F.lit(".*?".join(own)).alias("pattern")) for name, own in parts])
    start = F.struct(identifiers.alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        return F.when(F.rlike(state["left"], rule["holds"]), F.struct(
            F.regexp_replace(state["left"], rule["pattern"], F.lit(" ")).alias("left"),
            F.array_append(state["found"], rule["name"]).cast("array<string>").alias("found"))).otherwise(state)

    return F.array_distinct(F.aggregate(rules, start, apply, lambda state: state["found"]))


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``sentence_ids``, ``licences`` and ``permissive``.

    ``sentence_ids``: known licence sentences and names in the order of the text, as
    often as they occur; ``licences``: the licences they make up, in the order
    of the rules, tagged ones (``SPDX-License-Identifier``) last and in lower
    case; ``permissive``: whether all of these are permissive, null without a
    licence.  Of tagged licences to choose from, one is enough.  "All rights
    reserved" counts only where no licence is named.  A null or empty text has none.  Input columns with these names
    are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.withColumn("sentence_ids", _identifiers(text))
    joined = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    tagged = F.transform(F.filter("sentence_ids", lambda i: i.startswith("Spdx")), lambda i: F.substring_index(i, ":", -1))
    known = F.when(F.size("sentence_ids") > 0, F.array_distinct(F.concat(_licences(F.regexp_replace(joined, " ", "  ")), tagged))) \
        .otherwise(F.array().cast("array<string>"))
    choice = F.transform(F.filter("sentence_ids", lambda i: i.startswith("SpdxChoice:")), lambda i: F.substring_index(i, ":", -1))
    out = out.withColumn("licences", known)
    out = out.withColumn("licences", F.when(F.size("licences") > 1, F.array_remove("licences", "all rights reserved")).otherwise(F.col("licences")))
    needed = F.array_except("licences", choice)
    return out.withColumn("permissive", F.when(F.size("licences") > 0, F.forall(
        needed, lambda x: F.array_contains(F.lit(PERMISSIVE), x) | x.rlike(PERMISSIVE_TAG))))
