"""The data model: one core table for all code lists and two extension tables.

``versao`` identifies a release, ``tabela`` a code list and ``codigo`` a code within that list.
All three are strings compared by exact match. Every release is a full snapshot.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

KEY_COLUMNS = ["versao", "tabela", "codigo"]
CODE_KEY_COLUMNS = ["tabela", "codigo"]
SLICE_COLUMNS = ["versao", "tabela"]
# The same keys, reordered for large joins and aggregations. Sorting is faster when the first
# column has high cardinality.
SHUFFLE_KEY_COLUMNS = ["codigo", "tabela", "versao"]
SHUFFLE_CODE_COLUMNS = ["codigo", "tabela"]


@dataclass(frozen=True)
class Field:
    """A target column and the sheet header labels that map to it.

    A ``required`` field must have a column in the source sheet. A field that is not ``nullable``
    must have a value in every stored row.
    """

    name: str
    labels: tuple[str, ...]
    dtype: str = "string"
    required: bool = False
    nullable: bool = True

    @property
    def is_date(self) -> bool:
        return self.dtype == "date"

    @property
    def accepted_labels(self) -> tuple[str, ...]:
        return (self.name, *self.labels)


@dataclass(frozen=True)
class Target:
    """A table loaded from sheets. An extension is loaded only from the code list ``tabela``."""

    name: str
    code: Field
    content: tuple[Field, ...]
    tabela: str | None = None
    maker: str | None = None

    @property
    def is_extension(self) -> bool:
        return self.tabela is not None

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.code, *self.content)

    @property
    def content_columns(self) -> list[str]:
        return [field.name for field in self.content]

    @property
    def schema(self) -> dict[str, str]:
        content_types = {field.name: field.dtype for field in self.content}
        return {
            **dict.fromkeys(KEY_COLUMNS, "string"),
            **content_types,
            "row_hash": "string",
        }

    @property
    def columns(self) -> list[str]:
        return list(self.schema)

    @property
    def not_null_columns(self) -> list[str]:
        return [
            *KEY_COLUMNS,
            *(field.name for field in self.content if not field.nullable),
            "row_hash",
        ]

    def is_fed_by(self, tabela: str) -> bool:
        return self.tabela in (None, tabela)


TargetFrames = Mapping[Target, DataFrame]

# The publisher's column labels, which are case- and accent-sensitive. Content fields are
# fingerprinted in the order listed here.
TERMS = Target(
    name="termo",
    code=Field("codigo", ("Código do Termo", "Código"), required=True, nullable=False),
    content=(
        Field("termo", ("Termo", "Grupo"), required=True, nullable=False),
        Field(
            "descricao",
            (
                "Descrição Detalhada do Termo",
                "Descrição Detalhada",
                "Descrição detalhada",
            ),
        ),
        Field(
            "inicio_vigencia", ("Data de início de vigência",), "date", required=True
        ),
        Field("fim_vigencia", ("Data de fim de vigência",), "date", required=True),
        Field(
            "fim_implantacao", ("Data de fim de implantação",), "date", required=True
        ),
    ),
)
DRUGS = Target(
    name="medicamento",
    tabela="20",
    maker="laboratorio",
    code=Field("codigo", ("Código do Termo",), required=True, nullable=False),
    content=(
        Field("apresentacao", ("Apresentação",)),
        Field("laboratorio", ("Laboratório",)),
        Field("registro_anvisa", ("REGISTRO ANVISA",)),
    ),
)
DEVICES = Target(
    name="opme",
    tabela="19",
    maker="fabricante",
    code=Field("codigo", ("Código do Termo",), required=True, nullable=False),
    content=(
        Field("modelo", ("Modelo",)),
        Field("fabricante", ("Fabricante",)),
        Field("registro_anvisa", ("Registro Anvisa",)),
        Field("classe_risco", ("Classe de Risco",)),
        Field("nome_tecnico", ("NOME TÉCNICO",)),
    ),
)

EXTENSIONS = (DRUGS, DEVICES)
# In load order: extension rows reference core rows.
TARGETS = (TERMS, *EXTENSIONS)

# The content columns of both extensions, for results that show them side by side.
EXTENSION_COLUMNS = [
    *(name for name in DRUGS.content_columns if name not in DEVICES.content_columns),
    *DEVICES.content_columns,
]
