"""Table and column descriptions. Mart column descriptions are defined in ``marts``."""

from farehouse.models import marts

# The grain of each table.
TABLE_DESCRIPTIONS = {
    "stg_cities": "A city, as the raw row with its earliest launch date has it.",
    "stg_drivers": "A driver, as first recorded; later changes are in the driver history.",
    "stg_riders": "A rider's account, as first recorded.",
    "stg_trips": "A requested ride of any outcome, as first recorded.",
    "stg_payments": "One attempt to charge for a trip, as first recorded.",
    "stg_driver_status_events": "One moment at which a driver signed on or off.",
    "int_trips": "A staged trip with its duration and the flags that need no payment.",
    "int_payments": "All staged payment attempts that name one trip, added up.",
    "int_trips_enriched": "A staged trip with its payment totals and all fraud flags.",
    "int_driver_metrics": "A staged driver with lifetime measures, before publication.",
    "int_rider_metrics": "A staged rider with lifetime measures, before publication.",
    "facts_trips": "A published trip with its revenue and fraud flags, at the centre of the star.",
    "dim_drivers": "A published driver with the totals of their completed trips.",
    "dim_riders": "A published rider with the totals of their completed trips.",
    "dim_cities": "A published city, whether or not service has begun there.",
    "dim_vehicles": "A vehicle that a driver was assigned or a trip was made in.",
}

_CREATED_AT_DESCRIPTION = {"created_at": "When the record was made, in UTC."}
_UPDATED_AT_DESCRIPTION = {
    "updated_at": "When the staged version of the record was written, in UTC."
}
_TRIP_DESCRIPTIONS = {
    **marts.FACTS_TRIPS.columns,
    "city_id": "The city in which the trip was requested.",
    "driver_id": "The driver who was given the trip.",
    "rider_id": "The rider who booked it.",
    "vehicle_id": "The vehicle used.",
    "estimated_fare": "The price quoted at booking.",
    "surge_multiplier": "The factor by which high demand raised the price, if one was recorded.",
    "is_corporate": "Whether an employer pays.",
    **_CREATED_AT_DESCRIPTION,
    **_UPDATED_AT_DESCRIPTION,
}
_PAYMENT_DESCRIPTIONS = {
    "payment_id": "The attempt; one row each.",
    "trip_id": "The trip that was to be paid for.",
    "payment_status": "Whether the charge went through: success or failed.",
    "payment_provider": "The company that handled the charge.",
    "amount": "The sum asked for, in the attempt's currency.",
    "fee": "What the provider keeps of it.",
    "currency": "The code of the currency; amounts are never converted.",
    "created_at": "When the attempt was made, in UTC.",
}
_STATUS_EVENT_DESCRIPTIONS = {
    "event_id": "The event; one row each.",
    "driver_id": "The driver whose handset sent it.",
    "status": "Online for a sign-on, offline for a sign-off.",
    "event_timestamp": "When it happened by the handset's clock, in UTC.",
}
_PAYMENT_TOTALS_DESCRIPTIONS = {
    "trip_id": "The trip that the attempts name, known or not; null for those that name none.",
    "net_revenue": "Successful charges less provider fees, 0 if there are none.",
    "successful_payments": "Charges that went through.",
    "failed_payments": "Charges that were declined.",
    "duplicate_payment_flag": "Y if there was more than one attempt, a retry included, else N.",
}

# Column descriptions by table. Tables for the same entity share one mapping.
COLUMN_DESCRIPTIONS = {
    **dict.fromkeys(
        ("stg_trips", "int_trips", "int_trips_enriched"), _TRIP_DESCRIPTIONS
    ),
    **dict.fromkeys(("stg_cities", "dim_cities"), marts.DIM_CITIES.columns),
    **dict.fromkeys(
        ("stg_riders", "int_rider_metrics", "dim_riders"), marts.DIM_RIDERS.columns
    ),
    **dict.fromkeys(
        ("stg_drivers", "int_driver_metrics", "dim_drivers"), marts.DIM_DRIVERS.columns
    ),
    "stg_payments": _PAYMENT_DESCRIPTIONS,
    "stg_driver_status_events": _STATUS_EVENT_DESCRIPTIONS,
    "int_payments": _PAYMENT_TOTALS_DESCRIPTIONS,
    "facts_trips": marts.FACTS_TRIPS.columns,
    "dim_vehicles": marts.DIM_VEHICLES.columns,
}
