"""Selectors, labels and field names of the bill finder's result pages.

They live in one place so the same jobs can read other card-style listings by
passing another ``Markup`` or ``Labels``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Markup:
    """Where things are on a result page: class tokens, ids and texts."""

    card_class: str = "detalle-proyecto"
    paginator_class: str = "detalle-paginador"
    error_container_id: str = "principal-interno"
    error_text: str = "Error del servidor 500"
    metadata_class: str = "dp-metadata"
    title_class: str = "dp-texto"
    signers_class: str = "dp-firmantes"
    referrals_class: str = "dp-giros-diputados"
    senate_referrals_class: str = "dp-giros-senado"
    proceedings_class: str = "dp-tramites"
    link_classes: tuple[str, ...] = ("btn", "btn-info")
    summary_id: str = r"sumario\d+"
    # Index (from 0) of the metadata span that holds the docket id.
    docket_span: int = 1


@dataclass(frozen=True)
class Labels:
    """Metadata labels and child-table headers read by the search filters and reports."""

    chamber: str = "Iniciado en"
    docket: str = "Expediente"
    filing_date: str = "Fecha"
    agenda: str = "Orden del Día"
    law: str = "Ley"
    report_deputies: str = "Dictamen Diputados"
    report_senate: str = "Dictamen Senado"
    approved_deputies: str = "Aprobado Diputados"
    approved_senate: str = "Aprobado Senado"
    signer_name: str = "Firmante"
    signer_district: str = "Distrito"
    signer_bloc: str = "Bloque"
    committee: str = "Comisión"
    proceeding_date: str = "Fecha"
    proceeding_result: str = "Resultado"
    # The value a status label holds when the report or approval happened.
    yes: str = "Sí"

    def report_labels(self) -> list[str]:
        """The nine metadata labels that become report columns, in report order."""
        return [
            self.chamber,
            self.docket,
            self.filing_date,
            self.agenda,
            self.law,
            self.report_deputies,
            self.report_senate,
            self.approved_deputies,
            self.approved_senate,
        ]


MARKUP = Markup()
LABELS = Labels()

# Child tables of a card: (bills column, section name, class token of the table).
SECTIONS = (
    ("signers", "Firmantes", MARKUP.signers_class),
    ("referrals", "Giros", MARKUP.referrals_class),
    ("proceedings", "Tramites", MARKUP.proceedings_class),
)

# Report columns of each child table: (bills column, header, report column).
REPORT_TABLE_COLUMNS = (
    ("signers", LABELS.signer_name, "firmantes_firmante"),
    ("signers", LABELS.signer_district, "firmantes_distrito"),
    ("signers", LABELS.signer_bloc, "firmantes_bloque"),
    ("referrals", LABELS.committee, "giros_comision"),
    ("proceedings", LABELS.proceeding_date, "tramites_fecha"),
    ("proceedings", LABELS.proceeding_result, "tramites_resultado"),
)

# Base URL of the finder's result pages; a page is addressed by its number.
RESULTS_URL = "https://buscador.example.net/proyectos/resultados-buscador.html?pagina="
