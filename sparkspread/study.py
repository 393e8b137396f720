"""Domain constants for the margin study: companies, technologies and accounting concepts."""

import re
import unicodedata
from dataclasses import dataclass

# Technologies ordered by numeric code, 1 to 8: nuclear, reservoir hydro, mixed and pure
# pumped storage, natural gas, imported coal, domestic hard coal, black lignite.
TECHNOLOGIES = ("NC", "EB", "BX", "BP", "GN", "CI", "HN", "LN")
NUCLEAR = "NC"
PUMPED_STORAGE = ("BX", "BP")

# Costs are known for one company only; its competitors publish just revenue and production.
KNOWN_COMPANY = "EMPRESA1"
RIVAL_COMPANIES = ("EMPRESA2", "EMPRESA3")

# Markets of the non-peninsular systems, which are settled separately from the mainland.
EXCLUDED_MARKETS = ("Energia SEIE", "G. Potencia SEIE")

# System areas and units of measure, as spelled in the source data.
SPAIN = "ESPAÑA"
PORTUGAL = "PORTUGAL"
EUROS = "EUROS"
MWH = "MWH"

# Concepts included in a plant's costs.
COST_CONCEPTS = (
    "AMONIACO",
    "ATR",
    "BONO_SOCIAL_PEGO",
    "CALIZAS",
    "CANON HID",
    "CANON_CONCESION",
    "CANON_HID_CATALUÑA",
    "CANON_NC_CATALUÑA",
    "CANON_NC_EST",
    "CENTIMO_VERDE",
    "COSTE_COMBUSTIBLE",
    "IMPUESTO ELECT",
    "LUBRICANTES",
    "OTROS",
    "PEAJE GEN",
    "RELIQ_CANON_NC_CATALUÑA",
    "SERV_GEST_RES",
    "TASAS_MEDIOAMB",
    "TASA_ARAGON",
)

# Markets included in a plant's revenue.
MARKET_CONCEPTS = (
    "A. No Cobrados",
    "Ajuste",
    "Banda",
    "Bilateral",
    "D. Medida Contador",
    "G. Desvios",
    "G. Potencia LP",
    "G. Potencia MP",
    "I. G. Desvíos y Terciaria",
    "I. R. Cobertura",
    "I. Res. Pot. Adicional",
    "M. Diario",
    "M. Intradiario Continuo",
    "M. Intradiarios",
    "R. Cobertura",
    "R. Secundaria",
    "Redespachos",
    "Res. Pot. Adicional",
    "S. Regulacion",
    "S. Res. Pot. Adicional",
    "Terciaria",
    "VCF",
)

# Ledger concepts that are not plant operating costs, or that come from another source.
LEDGER_EXCLUDED_CONCEPTS = (
    "APLIC_LIQ_COB_CONTABLE",
    "CO2_COSTE_CARTERA",
    "CO2_MLDS_PROV",
    "COB_CONTABLE_INEFIC",
    "GESTION_DESVIOS_EGP",
    "INGR_MERCADO",
    "LOG_VENT_TER_CENIZAS - LOG_MARG_CARBON",
    "OTROS: Brokerage",
    "RELIQ_ATR",
    "RELIQ_CANON_HID",
    "RELIQ_CANON_NC_CATALUÑA",
    "RELIQ_CANON_NC_EST",
    "RELIQ_CO2_COSTE_CARTERA",
    "RELIQ_COMPRAS_SEIE",
    "RELIQ_COSTE_COMBUSTIBLE",
    "RELIQ_IMPUESTO_ELECT",
    "RELIQ_INGR_MERCADO",
    "RELIQ_LIQ_COB_CONTABLE",
    "RELIQ_LIQ_COB_ECONOMICA",
    "RELIQ_MTM_COB_ECONOMICA",
    "RELIQ_OTROS",
    "RELIQ_OTR_COMP_SEIE",
    "RELIQ_PEAJE_GEN",
    "RELIQ_SERV_GEST_RES",
    "RELIQ_VENTAS_SEIE",
    "SERV_GEST_RES",
)


def column_name(concept: str) -> str:
    """Return a concept's wide-table column name in ASCII snake_case, as accents, dots and spaces break some tools."""
    ascii_name = (
        unicodedata.normalize("NFKD", concept).encode("ascii", "ignore").decode()
    )
    return "_".join(re.findall("[a-z0-9]+", ascii_name.lower()))


COST_COLUMNS = tuple(map(column_name, COST_CONCEPTS))
MARKET_COLUMNS = tuple(map(column_name, MARKET_CONCEPTS))
CONCEPT_COLUMNS = COST_COLUMNS + MARKET_COLUMNS

PLANT_MONTH_KEYS = ("version_ym", "id_upr", "id_tecnologia")

# Random seed for all splits, samples and randomised models.
SEED = 42


@dataclass(frozen=True)
class Scope:
    """Technology, company and market filters for a run."""

    technologies: tuple[str, ...] = TECHNOLOGIES
    companies: tuple[str, ...] = (KNOWN_COMPANY, *RIVAL_COMPANIES)
    excluded_markets: tuple[str, ...] = EXCLUDED_MARKETS


DEFAULT_SCOPE = Scope()
