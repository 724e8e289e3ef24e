"""DuckDB SQL fragments shared by the reference queries of the jobs.

Each job module states, beside its code, a DuckDB query computing the
same result from the stored tables (registered as views under their table
names); the test suite compares job and query. These fragments are the
common layers: cleaned current records, staged views, rollups and the fact.
"""

# Characters removed from both ends of names, codes and labels: space and no-break space.
PAD = "' ' || chr(160)"


def current_cte(dataset: str) -> str:
    """CTE body of the current record set of one dataset."""
    base = {
        "generation": ("raw_electricity_generation", True, "generation_twh, share_of_generation_pct"),
        "demand": ("raw_electricity_demand", False, "demand_twh"),
        "emissions": ("raw_power_sector_emissions", True, "emissions_mtco2, share_of_emissions_pct"),
        "intensity": ("raw_carbon_intensity", False, "emissions_intensity_gco2_per_kwh AS carbon_intensity_gco2_per_kwh"),
    }[dataset]
    table, has_source, measures = base
    src = f", trim(series, {PAD}) AS energy_source" if has_source else ""
    sflag = ", is_aggregate_series" if has_source else ""
    key = "country_code, month, energy_source" if has_source else "country_code, month"
    keynn = " AND energy_source IS NOT NULL" if has_source else ""
    measure_names = ", ".join(m.split(" AS ")[-1].strip() for m in measures.split(","))
    order_rest = ", ".join(f"{c} DESC NULLS LAST" for c in
                           ["country_name", "is_aggregate_entity"] + (["is_aggregate_series"] if has_source else [])
                           + [m.strip() for m in measure_names.split(",")])
    cols = (f"country_name, country_code, month{', energy_source' if has_source else ''}, is_aggregate_entity"
            f"{sflag}, {measure_names}, extracted_at")
    return f"""
      SELECT {cols} FROM (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY extracted_at DESC, {order_rest}) AS rn
        FROM (
          SELECT trim(entity, {PAD}) AS country_name, upper(trim(entity_code, {PAD})) AS country_code,
                 CAST(date AS DATE) AS month{src}, is_aggregate_entity{sflag}, {measures}, extracted_at
          FROM {table}
        ) WHERE month IS NOT NULL AND country_code IS NOT NULL{keynn}
      ) WHERE rn = 1"""


LAYERS_CTE = f"""
  cur_generation AS ({current_cte("generation")}),
  cur_demand AS ({current_cte("demand")}),
  cur_emissions AS ({current_cte("emissions")}),
  cur_intensity AS ({current_cte("intensity")}),
  stg_generation AS (SELECT country_name, country_code, month, energy_source, generation_twh, share_of_generation_pct
                     FROM cur_generation WHERE is_aggregate_entity = false AND is_aggregate_series = false),
  stg_demand AS (SELECT country_name, country_code, month, demand_twh
                 FROM cur_demand WHERE is_aggregate_entity = false),
  stg_emissions AS (SELECT country_name, country_code, month, energy_source, emissions_mtco2, share_of_emissions_pct
                    FROM cur_emissions WHERE is_aggregate_entity = false AND is_aggregate_series = false),
  stg_intensity AS (SELECT country_name, country_code, month, carbon_intensity_gco2_per_kwh
                    FROM cur_intensity WHERE is_aggregate_entity = false),
  int_generation0 AS (
    SELECT country_name, country_code, month,
      sum(CASE WHEN energy_source IN ('Bioenergy', 'Hydro', 'Other renewables', 'Solar', 'Wind') THEN generation_twh ELSE 0 END) AS renewable_generation_twh,
      sum(CASE WHEN energy_source IN ('Coal', 'Gas', 'Other fossil') THEN generation_twh ELSE 0 END) AS fossil_generation_twh,
      sum(CASE WHEN energy_source = 'Nuclear' THEN generation_twh ELSE 0 END) AS nuclear_generation_twh,
      sum(CASE WHEN energy_source = 'Net imports' THEN generation_twh ELSE 0 END) AS net_imports_twh,
      sum(CASE WHEN energy_source NOT IN ('Bioenergy', 'Hydro', 'Other renewables', 'Solar', 'Wind', 'Coal', 'Gas',
          'Other fossil', 'Nuclear', 'Net imports') THEN generation_twh ELSE 0 END) AS other_twh,
      sum(CASE WHEN energy_source <> 'Net imports' THEN generation_twh ELSE 0 END) AS domestic_direct,
      sum(generation_twh) AS electricity_supply_twh
    FROM stg_generation GROUP BY country_name, country_code, month),
  int_generation AS (
    SELECT country_name, country_code, month, renewable_generation_twh, fossil_generation_twh, nuclear_generation_twh,
      net_imports_twh,
      CASE WHEN domestic_direct IS NOT NULL
           THEN renewable_generation_twh + fossil_generation_twh + nuclear_generation_twh + other_twh END
        AS domestic_generation_twh,
      electricity_supply_twh
    FROM int_generation0),
  int_emissions AS (
    SELECT country_name, country_code, month,
      sum(CASE WHEN energy_source IN ('Bioenergy', 'Hydro', 'Other renewables', 'Solar', 'Wind') THEN emissions_mtco2 ELSE 0 END) AS renewable_emissions_mtco2,
      sum(CASE WHEN energy_source IN ('Coal', 'Gas', 'Other fossil') THEN emissions_mtco2 ELSE 0 END) AS fossil_emissions_mtco2,
      sum(CASE WHEN energy_source = 'Nuclear' THEN emissions_mtco2 ELSE 0 END) AS nuclear_emissions_mtco2,
      sum(emissions_mtco2) AS total_emissions_mtco2
    FROM stg_emissions GROUP BY country_name, country_code, month),
  fact AS (
    SELECT d.country_name, d.country_code, d.month, d.demand_twh,
      g.renewable_generation_twh, g.fossil_generation_twh, g.nuclear_generation_twh, g.net_imports_twh,
      g.domestic_generation_twh, g.electricity_supply_twh,
      e.renewable_emissions_mtco2, e.fossil_emissions_mtco2, e.nuclear_emissions_mtco2, e.total_emissions_mtco2,
      i.carbon_intensity_gco2_per_kwh,
      g.renewable_generation_twh / nullif(g.domestic_generation_twh, 0) * 100.0 AS renewable_share_pct,
      g.fossil_generation_twh / nullif(g.domestic_generation_twh, 0) * 100.0 AS fossil_share_pct,
      g.nuclear_generation_twh / nullif(g.domestic_generation_twh, 0) * 100.0 AS nuclear_share_pct,
      g.net_imports_twh / nullif(d.demand_twh, 0) * 100.0 AS net_import_dependence_pct,
      g.electricity_supply_twh - d.demand_twh AS supply_demand_gap_twh
    FROM stg_demand d
    LEFT JOIN int_generation g ON g.country_code = d.country_code AND g.month = d.month
    LEFT JOIN int_emissions e ON e.country_code = d.country_code AND e.month = d.month
    LEFT JOIN stg_intensity i ON i.country_code = d.country_code AND i.month = d.month),
  forecast AS (
    SELECT country_code, month, actual_carbon_intensity_gco2_per_kwh, predicted_carbon_intensity_gco2_per_kwh,
      actual_carbon_intensity_gco2_per_kwh - predicted_carbon_intensity_gco2_per_kwh AS forecast_error_gco2_per_kwh,
      abs(actual_carbon_intensity_gco2_per_kwh - predicted_carbon_intensity_gco2_per_kwh) AS absolute_error_gco2_per_kwh,
      power(actual_carbon_intensity_gco2_per_kwh - predicted_carbon_intensity_gco2_per_kwh, 2) AS squared_error,
      CASE WHEN month < DATE '2023-01-01' THEN 'Training history'
           WHEN month < DATE '2025-01-01' THEN 'Validation' ELSE 'Final test' END AS evaluation_split,
      'Previous-month persistence' AS forecast_method
    FROM (
      SELECT country_code, month, carbon_intensity_gco2_per_kwh AS actual_carbon_intensity_gco2_per_kwh,
        lag(carbon_intensity_gco2_per_kwh) OVER (PARTITION BY country_code ORDER BY month) AS predicted_carbon_intensity_gco2_per_kwh
      FROM fact WHERE carbon_intensity_gco2_per_kwh IS NOT NULL
    ) WHERE predicted_carbon_intensity_gco2_per_kwh IS NOT NULL)"""


def with_layers(select: str) -> str:
    """A DuckDB query over the shared layers."""
    return f"WITH {LAYERS_CTE}\n{select}"
