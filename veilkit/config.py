"""Detection and rewrite rules, kept in one immutable object.

Every job takes a ``Rules`` instance so keywords, patterns, thresholds, the stop
list and the sample size can be reviewed and changed in one place instead of
being scattered through code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Email pattern used for column content tests and free-text scrubbing.
EMAIL_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"

# Phone pattern: optional country code, optional area code in parentheses,
# optional bare area code, then a nine-digit core in three groups. The look at
# the first character saves most of the search.
PHONE_PATTERN = (
    r"(?=[+(\d])"
    r"(?:\+\d{1,3}[\s-]?)?"
    r"(?:\(\d{2,3}\)[\s-]?)?"
    r"(?:\d{2,3}[\s-]?)?"
    r"\d{3}[\s-]?\d{3}[\s-]?\d{3}"
)

# One capitalised word of a person-name run in free text.
NAME_WORD = "[A-ZÁÀÂÃÉÊÍÓÔÕÚÇ][a-záàâãéêíóôõúç]+"

# Runs of two to four capitalised words, word-bounded.
NAME_RUN_PATTERN = r"\b" + NAME_WORD + r"(?:\s+" + NAME_WORD + r"){1,3}\b"

# Column-name keywords (substrings of the lower-cased name).
EMAIL_KEYWORDS = ("email", "e-mail", "mail", "correo", "correio")

PHONE_KEYWORDS = (
    "phone", "telephone", "telefone", "tel", "fone",
    "mobile", "cell", "celular", "movil", "movel",
    "whatsapp", "numero", "number",
)

NAME_KEYWORDS = (
    "name", "nome", "namen", "nombre",
    "first_name", "last_name", "full_name",
    "firstname", "lastname", "fullname",
    "author", "autor", "creator", "criador",
    "owner", "proprietario", "user", "usuario",
    "reviewer", "revisor", "approver", "aprovador",
    "contact", "contato", "person", "pessoa",
    "client", "cliente", "customer", "assigned",
)

# Column-name keywords that rule out a person-name column.
NAME_EXCLUSIONS = (
    "title", "titulo", "subject", "assunto", "product", "produto",
    "item", "project", "projeto", "description", "descricao",
    "content", "conteudo", "text", "texto", "note", "nota",
    "observation", "observacao", "date", "data", "amount", "quantia",
    "price", "preco", "value", "valor", "id", "identifier", "identificador",
    "observacoes", "phone", "telephone", "telefone", "email",
)

# Capitalised words that start a name run without being part of a name.
# Case-sensitive; a run keeps its leading stop words and only the rest is replaced.
STOP_WORDS = (
    "Article", "The", "And", "Or", "But", "In", "On", "At", "To", "For", "By", "With",
    "Contact", "Email", "Phone", "Address", "Dear", "Hello", "Regards", "From",
    "Mr", "Mrs", "Ms", "Dr", "Prof", "Sir", "Madam", "User", "Customer", "Client",
    "Assigned", "Support", "Agent", "Reported", "Issues", "Regarding", "Contacted",
    "Call",
    "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday",
    "January", "February", "March", "April", "May", "June", "July",
    "August", "September", "October", "November", "December",
    "Portugal", "Lisboa", "Porto", "Coimbra", "Brazil", "Brasília",
    "Spain", "Madrid", "France", "Paris", "England", "London",
    "English", "Portuguese", "Spanish", "French",
    "Company", "Corporation", "Limited", "Inc", "Ltd", "Group",
)


@dataclass(frozen=True)
class Rules:
    """All tunables of detection and rewriting."""

    email_pattern: str = EMAIL_PATTERN
    phone_pattern: str = PHONE_PATTERN
    name_run_pattern: str = NAME_RUN_PATTERN
    email_keywords: tuple[str, ...] = EMAIL_KEYWORDS
    phone_keywords: tuple[str, ...] = PHONE_KEYWORDS
    name_keywords: tuple[str, ...] = NAME_KEYWORDS
    name_exclusions: tuple[str, ...] = NAME_EXCLUSIONS
    stop_words: tuple[str, ...] = STOP_WORDS
    sample_size: int = 100
    name_vote_size: int = 10
    email_threshold: float = 0.5
    phone_threshold: float = 0.5
    name_threshold: float = 0.4
    name_min_chars: int = 3
    name_max_chars: int = 150
    name_min_words: int = 2
    name_max_words: int = 5
    min_phone_digits: int = 8
    long_text_chars: int = 100
    locale: str = "pt_PT"
    sample_seed: int = 17


DEFAULT_RULES = Rules()

# Kinds a column can be classified as.
NAME = "name"
EMAIL = "email"
PHONE = "phone"
NONE = "none"
FREE_TEXT = "free_text"
PII_KINDS = (NAME, EMAIL, PHONE)
