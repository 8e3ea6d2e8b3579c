"""Common personal names by script and gender, for name detection and pseudonym generation."""

FEMALE, MALE = "female", "male"

# Common given names, excluding those that are also ordinary words, such as Will or Rosa.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """Alice Amanda Anna Barbara Beatriz Camille Carmen Catherine Charlotte Chloé
        Claudia Elena Elizabeth Emily Emma Fernanda Gabriela Hannah Helen Isabel Jane Jennifer
        Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie
        Olivia Patricia Petra Sabine Sandra Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "LATIN",
        MALE,
    ): """Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel
        David Edward Francisco François George Hans Henry Jacques James Javier João John José
        Joseph Juan Jürgen Klaus Louis Lucas Luis Manuel Matthew Michael Miguel Nicolas Paul Pedro
        Peter Philippe Pierre Rafael Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): """Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья Ольга
        Светлана Татьяна Юлия""".split(),
    (
        "CYRILLIC",
        MALE,
    ): """Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Максим Михаил
        Николай Павел Сергей""".split(),
    (
        "GREEK",
        FEMALE,
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Common surnames. Russian and Greek ones are stems that take a gender-specific suffix.
_LATIN_SURNAMES = """Almeida Anderson Becker Bernard Carvalho Clark Costa Davis Dubois Durand Evans
    Fernández Ferreira Fischer García González Harris Hoffmann Johnson Jones Lambert Laurent Lewis
    López Martínez Meyer Miller Moreau Müller Oliveira Pereira Pérez Robinson Rodríguez Rossi
    Sánchez Santos Schmidt Schneider Silva Smith Taylor Thompson Wagner Weber Wilson""".split()
_RUSSIAN_STEMS = (
    """Васильев Волков Егоров Иванов Козлов Кузнецов Лебедев Морозов Новиков Павлов
    Петров Попов Смирнов Соколов""".split()
)
_GREEK_STEMS = (
    "Αντωνόπουλο Γεωργόπουλο Δημόπουλο Νικολόπουλο Παπαδόπουλο Σταυρόπουλο".split()
)

SURNAMES = {
    ("LATIN", FEMALE): _LATIN_SURNAMES,
    ("LATIN", MALE): _LATIN_SURNAMES,
    ("CYRILLIC", FEMALE): [stem + "а" for stem in _RUSSIAN_STEMS],
    ("CYRILLIC", MALE): _RUSSIAN_STEMS,
    ("GREEK", FEMALE): [stem + "υ" for stem in _GREEK_STEMS],
    ("GREEK", MALE): [stem + "ς" for stem in _GREEK_STEMS],
}

# Syllable onsets, vowels and codas for each script, and typical surname endings.
_SYLLABLE_PARTS = {
    "LATIN": ("bcdfghklmnprstvw", "aeiou", ["", *"lnr"]),
    "CYRILLIC": ("бвгджзклмнпрстхш", "аеиоу", ["", *"лнр"]),
    "GREEK": ("βγδζθκλμνξπρστφχ", "αεηιο", ["", *"λνρ"]),
}
_LATIN_ENDINGS = "berg dez ley mann ni ra son ton".split()
_ENDINGS = {
    ("LATIN", FEMALE): _LATIN_ENDINGS,
    ("LATIN", MALE): _LATIN_ENDINGS,
    ("CYRILLIC", FEMALE): ["кина", "кова", "ская"],
    ("CYRILLIC", MALE): ["кин", "ков", "ский"],
    ("GREEK", FEMALE): ["δάκη", "τίδου"],
    ("GREEK", MALE): ["δάκης", "τίδης"],
}
_SYLLABLE_COUNT = 3

# Honorifics mapped to the gender they imply, if any.
TITLES = {
    **dict.fromkeys("Mrs Ms Miss Frau Mme Madame Sra Señora Senhora".split(), FEMALE),
    **dict.fromkeys("Mr Herr Monsieur Sr Señor Senhor".split(), MALE),
    **dict.fromkeys("Dr Prof".split()),
}


def generate_surname(script: str, gender: str, seed: int) -> str:
    """Generate a pronounceable surname from a large seed. Unknown scripts fall back to Latin."""
    script = script if script in _SYLLABLE_PARTS else "LATIN"
    name = ""
    for choices in (
        *_SYLLABLE_PARTS[script] * _SYLLABLE_COUNT,
        _ENDINGS[script, gender],
    ):
        seed, choice = divmod(seed, len(choices))
        name += choices[choice]
    return name.capitalize()
