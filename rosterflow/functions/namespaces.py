"""XML namespaces used by a deployment's feed services."""

from dataclasses import dataclass, fields
from xml.sax.saxutils import quoteattr


class Namespace(str):
    """A namespace URI."""

    def tag(self, local_name: str) -> str:
        """Return the qualified tag in the ``{namespace}local_name`` form used by the XML reader."""
        return f"{{{self}}}{local_name}"

    def declaration(self, prefix: str | None = None) -> str:
        """Return the ``xmlns`` attribute that binds this namespace to a prefix or declares it as the default."""
        return f" xmlns{':' + prefix if prefix else ''}={quoteattr(self)}"


@dataclass(frozen=True)
class Namespaces:
    """Namespace URIs for each XML vocabulary. The defaults are placeholders; pass your service's URIs as strings."""

    atom: Namespace = Namespace("urn:example:atom")
    data: Namespace = Namespace("urn:example:data")
    contact: Namespace = Namespace("urn:example:contact")
    search: Namespace = Namespace("urn:example:search")
    record: Namespace = Namespace("urn:example:record")

    def __post_init__(self) -> None:
        for field in fields(self):
            object.__setattr__(self, field.name, Namespace(getattr(self, field.name)))


DEFAULT_NAMESPACES = Namespaces()
