"""The shop's business constants, gathered in one frozen configuration.

These values decide report numbers, so they are stated exactly as the shop
uses them.  Jobs take a ``ShopRules`` argument; ``DEFAULT_RULES`` is the
shop's own configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ShopRules:
    # Product-code fragments that mark free gifts; such lines cost 0.
    gift_tokens: tuple[str, ...] = ("BRINDESITE", "PRIMEA1", "PKM426-4", "MIMORA", "BSG-TESTER")

    # Category-id path fragments and the product class they give, first match wins.
    kit_paths: tuple[str, ...] = ("/8/458/", "/8/485/")
    wholesale_paths: tuple[str, ...] = ("/8/457/", "/8/486/")
    outlet_paths: tuple[str, ...] = ("/4/248/",)
    kit_label: str = "Kit/Duplinha"
    wholesale_label: str = "Atacado"
    outlet_label: str = "Outlet"
    regular_label: str = "Regular"
    other_label: str = "Outros"

    # Marketing-source spellings (compared in lower case) and the channel they fold into.
    channel_spellings: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("Instagram", ("insta", "instagram", "ig", "crm-intagram", "crmintagram",
                       "crm-inagram", "crminagram", "crminstagram")),
        ("WhatsApp", ("whatsapp", "crm-whatsapp", "crmwhatsapp")),
        ("YouTube", ("youtube", "crm-youtube", "crmyoutube", "yc")),
        ("BTG360", ("btg", "btg360")),
        ("CRM-Vendas", ("crm-venda", "crmvenda", "crm-vendas", "crmvendas")),
    )
    # Source values (exact case) that count as organic traffic, and its label.
    organic_values: tuple[str, ...] = ("", "nan", "None", "undefined")
    organic_label: str = "Orgânico/Direto"

    # Coupon codes (upper case) for free shipping and the family they fold into.
    free_shipping_coupons: tuple[str, ...] = ("FRETE0", "FRETE 0")
    free_shipping_group: str = "FRETE0"
    product_link_group: str = "X (link produto)"

    # Promotion name that flags the Prime customer campaign (any letter case).
    prime_phrase: str = "C&G Compre Kit e Cliente Prime"
    prime_days: tuple[int, ...] = (6, 7)
    prime_validity: str = "6-7 Prime"

    # Validity texts that make a cost rule apply on every day.
    always_valid: tuple[str, ...] = ("", "nan", "forever", "TRUE", "PC", "-")

    # Stock warehouse whose rows carry sellable stock and cost.
    billing_warehouse: str = "FATURAMENTO"

    # Promotion sheet layout: 0-based cells of code, validity and cost, and the header text.
    promo_code_cell: int = 2
    promo_validity_cell: int = 9
    promo_cost_cell: int = 22
    promo_header: str = "Código"
    promo_gift_token: str = "BRINDESITE"

    # Kit cost file header names.
    kit_file_columns: tuple[str, str, str] = ("Código", "Almoxarifado", "Custo unit. líquido")
    kit_file_delimiters: tuple[str, ...] = (";", ",", "\t", "|")

    # Cost-cascade step labels, in cascade order.
    source_gift: str = "BRINDE"
    source_prime: str = "CT_PRIME"
    source_override: str = "CT_CONFIRMADO"
    source_promo: str = "PROMOMOS"
    source_kit: str = "CUSTO_KITS"
    source_stock: str = "ESTOQUE"
    source_none: str = "SEM_CUSTO"

    # Suggested actions of the profitability reports.
    action_review: str = "\u26a0\ufe0f Revisar"
    action_replicate: str = "\u2705 Replicar"
    action_expand: str = "\u2705 Ampliar"
    action_keep: str = "\U0001f4ca Manter"

    # Purchase priorities, most urgent first (their code points sort in this order).
    priority_urgent: str = "\U0001f534 URGENTE"
    priority_high: str = "\U0001f7e0 ALTA"
    priority_medium: str = "\U0001f7e1 MÉDIA"
    priority_ok: str = "\U0001f7e2 OK"
    # Profit and days-of-cover thresholds of the priorities.
    urgent_profit: float = 100.0
    high_profit: float = 50.0
    short_cover_days: int = 7
    medium_cover_days: int = 14
    no_sales_cover: int = 999
    horizon_days: int = 30

    # Local time zone of the shop, the freshness limit and the sync lookback.
    local_zone: str = "America/Sao_Paulo"
    live_minutes: float = 10.0
    lookback_minutes: int = 15

    # Status fragment (any case) that removes a line from every report.
    cancel_token: str = "cancel"

    # Labels of the P&L statement rows and the bridge steps.
    statement_items: tuple[str, ...] = ("Receita Bruta", "Descontos", "Receita Líquida",
                                        "Custo Produtos", "  → C&G Campanha", "Lucro Bruto")
    bridge_steps: tuple[str, ...] = ("RB", "-Descontos", "RL", "-Custo", "Lucro")

    kit_categories: tuple[str, ...] = field(init=False, default=())

    def __post_init__(self):
        object.__setattr__(self, "kit_categories", (self.kit_label, self.wholesale_label))


DEFAULT_RULES = ShopRules()
