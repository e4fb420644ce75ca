"""Reference data for detecting personal names and generating realistic surrogates."""

from __future__ import annotations

import unicodedata

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE, MALE, GIVEN, SURNAME)

# Common given names, keyed by script and typical gender.
GIVEN_NAMES = {
    ("LATIN", FEMALE): (
        "alice amelia anna barbara camille carmen claire elena elizabeth emily emma fatima hannah "
        "helen ingrid isabel jane jennifer jessica julia karen laura linda lisa lucia margaret "
        "maria marie mary monika olivia patricia priya sarah sofia sophie susan ursula"
    ).split(),
    ("LATIN", MALE): (
        "ahmed andrew antonio bob carlos charles daniel david diego edward george hans henry "
        "jacques james javier john jose joseph juan klaus lucas luis matthew michael miguel "
        "mohammed oliver paul peter pierre rahul richard robert stefan steven thomas william"
    ).split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "александр алексей андрей дмитрий иван михаил николай павел сергей".split(),
    ("GREEK", FEMALE): "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "γεώργιος γιάννης δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
}
KIND_OF_GIVEN_NAME = {
    name: kind for (_, kind), names in GIVEN_NAMES.items() for name in names
}

# Honorifics, mapped to the kind of given name that follows them.
TITLES = {
    **dict.fromkeys(
        ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Г-жа"), FEMALE
    ),
    **dict.fromkeys(("Mr", "Herr", "Monsieur", "Señor", "Г-н"), MALE),
    **dict.fromkeys(("Mx", "Dr", "Prof"), GIVEN),
}

# Phrases that introduce a person by their given name.
INTRODUCTIONS = {
    **dict.fromkeys(("Her name is", "her name is"), FEMALE),
    **dict.fromkeys(("His name is", "his name is"), MALE),
    **dict.fromkeys(
        ("My name is", "my name is", "Ich heiße", "Je m'appelle", "Me llamo"), GIVEN
    ),
}

# Per script: the consonants, vowels and given-name suffixes (by kind) used to generate surrogates.
PHONEMES_BY_SCRIPT = {
    "LATIN": ("bdfghklmnprstvz", "aeiou", {FEMALE: "na", MALE: "no", GIVEN: "n"}),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", {FEMALE: "на", MALE: "мир", GIVEN: "ша"}),
    "GREEK": ("βγδζθκλμνπρστ", "αειο", {FEMALE: "να", MALE: "νος", GIVEN: "ν"}),
}

# Gender-specific surname suffixes, which are preserved in surrogates.
SURNAME_SUFFIXES = "ов ова ев ева ин ина ский ская ος ου ης ski ska".split()


def detect_script(word: str) -> str:
    """Return the Unicode script of a word's first character, such as ``LATIN``."""
    return unicodedata.name(word[0], "").partition(" ")[0]
