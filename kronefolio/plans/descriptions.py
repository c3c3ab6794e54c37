"""Catalog descriptions for the published relations and their columns."""

from kronefolio.functions.money import LUMP_SUM_SENTINEL

MODEL_DESCRIPTIONS = {
    "trades": "One trade, as stored in the ledger.",
    "assets": "One entry of the asset list, as stored.",
    "strategies": "One entry of the strategy list, as stored.",
    "fx_rates": "The exchange rates of one publishing day, as stored.",
    "base_assets": "One entry of the asset list, priced in its own currency. A name may be listed more than once.",
    "base_transactions": "One purchase or sale, priced in the currency that it was made in.",
    "stg_strategies": "One entry of the list of investment strategies.",
    "stg_fx": "One calendar day with its exchange rates. Days without a publication carry the last known rates.",
    "stg_assets": "One entry of the asset list, priced in NOK at the newest exchange rate.",
    "stg_transactions": "One purchase or sale, priced in NOK at the exchange rate of its day.",
    "int_purchase": "One position: all trades of an asset under one strategy and note, netted.",
    "fct_status": "One position with its cost and its value, as of the last build.",
    "status_by_assets": "One traded asset: its figures as of the last build, and its present classification.",
    "status_by_asset_groups": "One main group of assets. Assets that the list lacks form the group without a name.",
    "status_by_strategies": "One investment strategy with the figures of all its positions, as of the last build.",
}

_COLUMN_DESCRIPTIONS = {
    "date": "The day of the trade.",
    "name": "The name of the strategy.",
    "asset_name": "The name by which trades refer to the asset.",
    "asset_id": "The asset's ticker symbol; null if it is not listed on an exchange.",
    "main_group": "The broad class of the asset, such as shares or bonds.",
    "asset_main_group": "The broad class that the assets share.",
    "sub_group": "The kind of asset within its main group.",
    "sector": "The industry that the asset belongs to.",
    "region": "The part of the world that the asset belongs to.",
    "sub_region": "The country or market within the region.",
    "price": "The price of one unit, or a whole lump sum, in the row's currency.",
    "currency": "The currency of the price. Only NOK, USD and KRW can be converted.",
    "original_currency": "The currency that the price had before it was converted.",
    "updated_at": "The day that the asset's price is from.",
    "amounts": f"Units bought, or sold if negative. {LUMP_SUM_SENTINEL} is no quantity but marks a lump sum.",
    "strategy_name": "The investment strategy.",
    "strategy_details": "A free note that divides a strategy's holding into positions.",
    "version": "A number that is changed by hand to make a correction count.",
    "transaction_version": "A number that is changed by hand to make a correction count.",
    "usdnok": "The rate in NOK per USD.",
    "nokkrw": "The rate in KRW per NOK, the opposite direction to usdnok.",
    "purchase_amounts": f"Units held. {LUMP_SUM_SENTINEL} is no quantity but marks that a lump sum is among them.",
    "purchase_sum": "NOK paid for purchases less NOK received for sales. Trades without a rate add nothing.",
    "average_purchase_price": "Net cost in NOK per unit held; null for lump sums and when nothing is held.",
    "balance": "The value in NOK at the asset prices of the last build.",
    "balance_percentage": "The group's share of the whole portfolio's value, in percent.",
    "profit": "Value less net cost, in NOK.",
    "profit_percentage": "Profit in percent of net cost; null for what is closed, worthless or free.",
}

_RATE_DATE_DESCRIPTION = {"date": "The day on which the rates apply."}
_NOK_PRICE_DESCRIPTION = {
    "price": "The price of one unit, or a whole lump sum, in NOK; null where no rate applies."
}
_DESCRIPTION_OVERRIDES = {
    "fx_rates": _RATE_DATE_DESCRIPTION,
    "stg_fx": _RATE_DATE_DESCRIPTION,
    "stg_assets": _NOK_PRICE_DESCRIPTION,
    "stg_transactions": _NOK_PRICE_DESCRIPTION,
    "status_by_strategies": {
        "average_purchase_price": "The mean cost in NOK of a whole position, weighted by units. It is no unit price."
    },
}


def column_descriptions(model: str) -> dict[str, str]:
    """Return descriptions by column name, with the model's overrides applied."""
    return _COLUMN_DESCRIPTIONS | _DESCRIPTION_OVERRIDES.get(model, {})
